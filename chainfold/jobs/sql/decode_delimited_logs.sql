-- with logs as output_logs
SELECT output_id, result_pos, log_pos, name AS column_name, event_table,
       len(tokens)::INTEGER AS token_count, if(kind = 'string', text, NULL) AS text_value,
       number AS number_value, flag AS flag_value
FROM routed JOIN field_values USING (log_id, parse_mode)
WHERE parse_mode = 'csv'
QUALIFY NOT bool_or(bad) OVER (PARTITION BY log_id)
