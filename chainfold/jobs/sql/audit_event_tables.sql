WITH stored AS (
    SELECT 'pool_fee' AS event_table, * FROM stored_fees
    UNION ALL BY NAME
    SELECT 'bridge_deposit' AS event_table, * FROM stored_deposits
), fresh AS (
    FROM typed WHERE event_table IN ('pool_fee', 'bridge_deposit')
), paired AS (
    SELECT coalesce(r.event_table, e.event_table) AS event_table, indexer_id, log_id, contract_id,
           coalesce(event_hash, indexer_log_hash) AS hash,
           coalesce(block_height, indexer_block_height) AS height,
           [name FOR name IN [
               if(amount IS DISTINCT FROM n['amount'], 'amount', NULL),
               if(asset IS DISTINCT FROM s['asset'], 'asset', NULL),
               if(lp_fee IS DISTINCT FROM n['lp_fee'], 'lp_fee', NULL),
               if(multiplier_bps IS DISTINCT FROM n['multiplier_bps'], 'multiplier_bps', NULL),
               if(network_credit IS DISTINCT FROM n['network_credit'], 'network_credit', NULL),
               if(node_bucket IS DISTINCT FROM n['node_bucket'], 'node_bucket', NULL),
               if(node_share IS DISTINCT FROM n['node_share'], 'node_share', NULL),
               if(protocol_fee IS DISTINCT FROM n['protocol_fee'], 'protocol_fee', NULL),
               if(recipient IS DISTINCT FROM s['recipient'], 'recipient', NULL),
               if(s_bps IS DISTINCT FROM n['s_bps'], 's_bps', NULL),
               if(sender IS DISTINCT FROM s['sender'], 'sender', NULL),
               if(total_fee IS DISTINCT FROM n['total_fee'], 'total_fee', NULL)
           ] IF name IS NOT NULL] AS differing,
           CASE WHEN indexer_id IS NULL THEN 'missing'
                WHEN indexer_log_hash IS NULL THEN 'unhashed'
                WHEN indexer_id > min(indexer_id) OVER (PARTITION BY r.event_table, indexer_log_hash)
                    THEN 'duplicate'
                WHEN log_id IS NULL THEN 'orphan' END AS fault
    FROM stored r FULL JOIN fresh e ON r.event_table = e.event_table AND indexer_log_hash = event_hash
)
SELECT event_table, indexer_id, log_id, coalesce(fault, 'stale') AS finding, hash AS event_hash,
       height AS block_height, if(fault IS NULL, differing, NULL) AS stale_columns,
       if(fault IS NULL, newest - height, NULL) AS blocks_back
FROM paired
LEFT JOIN (SELECT contract_id, max(block_height) AS newest FROM stored_logs GROUP BY ALL) USING (contract_id)
WHERE fault IS NOT NULL OR len(differing) > 0
