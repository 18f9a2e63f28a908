-- with registry as extended_registry
-- with logs as indexed_logs
SELECT l.contract_id, sha256(l.block_height || ':' || l.tx_hash || ':' || l.log) AS event_hash,
       l.block_height, l.tx_hash, l.output_id, l.ts, l.log, d.event_table,
       CASE WHEN d.event_table IS NULL THEN 'unmapped'
            WHEN d.bad_columns IS NOT NULL THEN 'rejected'
            WHEN EXISTS (
                FROM decoded e
                WHERE e.log_id < d.log_id AND e.bad_columns IS NULL
                  AND e.event_table = d.event_table AND e.event_hash = d.event_hash
            ) THEN 'duplicate'
            ELSE 'typed' END AS outcome
FROM logs l LEFT JOIN decoded d USING (log_id)
