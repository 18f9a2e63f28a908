SELECT output_id, result_pos, log_pos, output_height, contract_id, log, tx_hash, block_height,
       height_source, ts, time_source
FROM timed_logs
