FROM (
    SELECT indexer_contract_id AS pool_contract, sum(node_bucket) AS node_bucket_total,
           sum(coalesce(node_share, 0)) AS node_share_total,
           sum(coalesce(network_credit, 0)) AS network_credit_total
    FROM stored_fees WHERE node_bucket IS NOT NULL GROUP BY ALL
) JOIN (
    SELECT DISTINCT ON (pool_contract) indexer_contract_id AS pool_contract,
           multiplier_bps AS last_multiplier_bps, s_bps AS last_s_bps
    FROM stored_fees WHERE multiplier_bps IS NOT NULL
    ORDER BY indexer_block_height DESC, indexer_id DESC
) USING (pool_contract)
