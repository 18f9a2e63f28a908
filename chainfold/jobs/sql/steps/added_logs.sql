SELECT DISTINCT contract_id, block_height, tx_hash, log, ts
FROM polled_logs ANTI JOIN stored_logs USING (contract_id, block_height, tx_hash, log)
