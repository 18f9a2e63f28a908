-- with registry as extended_registry
WITH phases AS (
    SELECT 'started' AS phase, count(*) AS registered_contracts FROM discovered_contracts
    UNION ALL
    SELECT 'polled', count(*) FROM registry
), held AS (
    SELECT unnest(['started', 'polled']) AS phase, contract_id, block_height, ts FROM stored_logs
    UNION ALL
    SELECT 'polled', contract_id, block_height, ts FROM added_logs
)
SELECT phase, coalesce(max(block_height), 0) AS latest_block_height,
       coalesce(max(ts), TIMESTAMPTZ '2026-05-08 00:00:00+00') AS last_update,
       count(DISTINCT contract_id) AS tracked_contracts, count(contract_id) AS total_logs,
       registered_contracts, (SELECT count(DISTINCT event_table) FROM rules) AS event_tables
FROM phases LEFT JOIN held USING (phase)
GROUP BY phase, registered_contracts
