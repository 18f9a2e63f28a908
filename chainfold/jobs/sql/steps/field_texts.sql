-- One row per routed log and distinct column of its rule, with the text that the column selects.
SELECT log_id, parse_mode, f.name, f.kind,
       max(CASE WHEN parse_mode = 'json' THEN json_extract_string(log, f.selector)
                WHEN f.token_count <> len(tokens) THEN NULL
                WHEN key_delimiter <> '' AND contains(token, key_delimiter)
                    THEN token[instr(token, key_delimiter) + length(key_delimiter):]
                ELSE token END) AS text
FROM (
    SELECT *, trim(tokens[try_cast(f.selector AS INTEGER) + 1], (FROM blanks)) AS token
    FROM (SELECT log_id, log, parse_mode, key_delimiter, tokens, unnest(field_list) AS f FROM routed)
)
GROUP BY ALL
