SELECT log_id, event_table, row_number() OVER (PARTITION BY event_table ORDER BY log_id) AS indexer_id
FROM typed
