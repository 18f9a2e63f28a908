SELECT l.contract_id, r.discover_event, l.output_height
FROM output_logs l JOIN rules r ON r.log_type = r.discover_event AND r.discover_event <> ''
WHERE l.contract_id NOT IN (SELECT contract_id FROM discovered_contracts)
  AND CASE WHEN r.parse_mode = 'json' AND json_valid(l.log) THEN (l.log -> '$.type') = to_json(r.log_type)
           WHEN r.parse_mode = 'csv' THEN r.log_type = trim(
               split_part(l.log, coalesce(nullif(r.token_delimiter, ''), ' '), 1), (FROM blanks)) END
QUALIFY row_number() OVER (PARTITION BY l.contract_id ORDER BY l.log_id, r.rule_no) = 1
