-- The raw log table that indexing all outputs gives.
SELECT l.* FROM timed_logs l JOIN start_heights USING (contract_id)
WHERE output_height > start_height
QUALIFY log_id = min(log_id) OVER (PARTITION BY contract_id, block_height, tx_hash, log)
