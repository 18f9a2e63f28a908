SELECT log_id, contract_id, event_table, bad_columns, log FROM decoded WHERE bad_columns IS NOT NULL
