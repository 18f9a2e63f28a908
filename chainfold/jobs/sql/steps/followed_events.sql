-- The rows that a replay, the frames and the outputs add in turn, without their ids.
SELECT event_table, event_hash AS indexer_log_hash, stage, block_height AS indexer_block_height,
       tx_hash AS indexer_tx_hash, ts AS indexer_ts, contract_id AS indexer_contract_id
FROM (
    SELECT 1 AS stage, * FROM typed
    UNION ALL BY NAME SELECT 2 AS stage, * FROM frame_events
    UNION ALL BY NAME SELECT 3 AS stage, * FROM output_events
)
QUALIFY row_number() OVER (PARTITION BY event_table, event_hash ORDER BY stage, log_id) = 1
