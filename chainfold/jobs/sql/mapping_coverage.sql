SELECT l.contract_id, d.event_table,
       CASE WHEN h.start_height IS NULL THEN 'untracked'
            WHEN d.log_id IS NULL THEN 'unmapped'
            WHEN l.block_height < h.start_height THEN 'early'
            WHEN d.bad_columns IS NOT NULL THEN 'rejected'
            WHEN e.log_id IS NULL THEN 'duplicate'
            WHEN coalesce(d.filled_columns, 0) = 0 THEN 'empty'
            ELSE 'typed' END AS outcome,
       count(*) AS logs, min(l.block_height) AS first_height, max(l.block_height) AS last_height,
       arg_max(l.log, l.log_id) AS example_log
FROM logs l
LEFT JOIN start_heights h ON h.contract_id = l.contract_id
LEFT JOIN decoded d ON d.log_id = l.log_id
LEFT JOIN typed e ON e.log_id = l.log_id
GROUP BY ALL
