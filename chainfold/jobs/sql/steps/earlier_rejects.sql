-- with rules as earlier_mappings
SELECT log_id, contract_id, block_height, event_hash, log, event_table AS old_event_table,
       bad_columns AS old_bad_columns
FROM decoded WHERE bad_columns IS NOT NULL
