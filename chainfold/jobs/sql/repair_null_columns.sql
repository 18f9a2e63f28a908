WITH recent AS (
    SELECT DISTINCT ON (event_hash) event_hash, s, n FROM decoded d
    WHERE event_table = 'pool_fee' AND bad_columns IS NULL
      AND block_height >= (SELECT max(block_height) - 5000 FROM logs WHERE contract_id = d.contract_id)
), old AS (
    SELECT indexer_id, indexer_log_hash, asset, total_fee, protocol_fee, lp_fee, node_share,
           network_credit, node_bucket, multiplier_bps, s_bps
    FROM stored_fees
), new AS (
    SELECT indexer_id, coalesce(s['asset'], asset) AS asset,
           coalesce(n['total_fee'], total_fee) AS total_fee,
           coalesce(n['protocol_fee'], protocol_fee) AS protocol_fee,
           coalesce(n['lp_fee'], lp_fee) AS lp_fee, coalesce(n['node_share'], node_share) AS node_share,
           coalesce(n['network_credit'], network_credit) AS network_credit,
           coalesce(n['node_bucket'], node_bucket) AS node_bucket,
           coalesce(n['multiplier_bps'], multiplier_bps) AS multiplier_bps,
           coalesce(n['s_bps'], s_bps) AS s_bps
    FROM old LEFT JOIN recent ON event_hash = indexer_log_hash AND (
        asset IS NULL OR 8 > list_count([total_fee, protocol_fee, lp_fee, node_share, network_credit,
                                         node_bucket, multiplier_bps, s_bps]))
)
SELECT *, indexer_id IN (
    SELECT indexer_id FROM (FROM new EXCEPT SELECT * EXCLUDE (indexer_log_hash) FROM old)) AS changed
FROM new
