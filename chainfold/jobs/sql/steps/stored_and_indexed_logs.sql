FROM stored_logs
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM contract_logs) + log_id, contract_id, block_height, tx_hash,
       log, ts
FROM indexed_logs ANTI JOIN stored_logs USING (contract_id, block_height, tx_hash, log)
