-- with logs as output_logs
SELECT output_id, result_pos, log_pos, name AS column_name, event_table, text AS value_text
FROM routed JOIN field_texts USING (log_id, parse_mode)
WHERE parse_mode = 'json'
