-- with registry as extended_registry
SELECT *, logs_added + (SELECT count(*) FROM stored_logs s WHERE s.contract_id = c.contract_id) AS total_logs,
       coalesce((SELECT max(output_height) FROM polled_logs p WHERE p.contract_id = c.contract_id),
                resume_height) AS next_height
FROM (
    SELECT *, (SELECT count(*) FROM polled_logs p WHERE p.contract_id = h.contract_id) AS logs_read,
           (SELECT count(*) FROM added_logs a WHERE a.contract_id = h.contract_id) AS logs_added
    FROM resume_heights h
) c
