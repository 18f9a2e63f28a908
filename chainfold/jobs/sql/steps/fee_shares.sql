SELECT indexer_contract_id AS pool_contract, asset, span, coalesce(lp_fee, 0) AS lp,
       coalesce(node_share, 0) AS node, coalesce(network_credit, 0) AS network,
       coalesce(total_fee, lp + node + network) AS total, coalesce(protocol_fee, node + network) AS protocol
FROM stored_fees JOIN spans ON indexer_ts > since
