-- Each log with the first of its contract's rules that it matches.
SELECT l.*, r.event_table, r.parse_mode, r.key_delimiter, r.field_list,
       CASE WHEN r.parse_mode = 'json' THEN NULL
            WHEN r.token_delimiter = '' THEN regexp_extract_all(l.log, '[^\t-\r\x{85}\pZ]+')
            ELSE string_split(l.log, r.token_delimiter) END AS tokens
FROM (SELECT *, CASE WHEN json_valid(log) THEN log -> '$.type' END AS json_type_value FROM logs) l
JOIN contract_rules r USING (contract_id)
WHERE CASE r.parse_mode
    WHEN 'json' THEN l.json_type_value = to_json(r.log_type)
    WHEN 'csv' THEN r.log_type = trim(
        split_part(l.log, coalesce(nullif(r.token_delimiter, ''), ' '), 1), (FROM blanks))
END
QUALIFY r.rule_no = min(r.rule_no) OVER (PARTITION BY l.log_id)
