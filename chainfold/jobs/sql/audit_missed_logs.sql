SELECT output_id, result_pos, log_pos, contract_id, output_height, cursor_height, block_height,
       tx_hash, log
FROM output_logs
JOIN start_heights USING (contract_id)
JOIN (SELECT contract_id, max(block_height) AS cursor_height FROM stored_logs GROUP BY ALL) USING (contract_id)
ANTI JOIN stored_logs USING (contract_id, block_height, tx_hash, log)
WHERE output_height > start_height AND output_height <= cursor_height
QUALIFY log_id = min(log_id) OVER (PARTITION BY contract_id, block_height, tx_hash, log)
