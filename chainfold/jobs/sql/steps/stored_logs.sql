SELECT id AS log_id, contract_address AS contract_id, block_height, tx_hash, log, ts FROM contract_logs
