WITH RECURSIVE read AS (
    SELECT l.*, r.field_list, coalesce(r.key_delimiter, '=') AS marker,
           CASE WHEN r.parse_mode = 'csv' THEN r.tokens
                WHEN r.log_id IS NULL AND contains(l.log, '|') AND trim(l.log, (FROM blanks))[1] <> '{'
                    THEN string_split(l.log, '|') END AS parts,
           CASE WHEN json_valid(l.log) THEN l.log::JSON END AS document
    FROM logs l LEFT JOIN routed r USING (log_id)
), layouts AS (
    SELECT *, len(parts) AS token_count,
           CASE WHEN parts IS NOT NULL THEN 'csv'
                WHEN json_type(document, '$.type') = 'VARCHAR' THEN 'json' ELSE 'other' END AS mode,
           CASE mode WHEN 'csv' THEN parts[1] WHEN 'json' THEN document ->> '$.type' END AS first
    FROM read
), nodes AS (
    SELECT log_id, '$' AS selector, document AS value FROM layouts WHERE mode = 'json'
    UNION ALL
    SELECT log_id, selector || '.' || name, value -> ('/' || replace(replace(name, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(list_distinct(json_keys(value))) AS name FROM nodes)
    WHERE name <> '' AND NOT contains(name, '.')
), fields AS (
    SELECT log_id, selector, value ->> '$' AS text
    FROM nodes WHERE json_type(value) IS DISTINCT FROM 'OBJECT' AND selector <> '$.type'
    UNION ALL
    SELECT log_id, place::VARCHAR,
           if(marker <> '' AND contains(token, marker), token[instr(token, marker) + length(marker):], token)
    FROM (
        SELECT *, trim(parts[place + 1], (FROM blanks)) AS token
        FROM (SELECT log_id, marker, parts, unnest(range(1, token_count)) AS place FROM layouts)
    )
)
SELECT contract_id, mode AS parse_mode, if(mode = 'csv', trim(first, (FROM blanks)), first) AS log_type,
       token_count, selector, count(*) AS logs,
       count(*) FILTER (regexp_full_match(trim(text, (FROM blanks)), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
           AS numbers,
       count(*) FILTER (len([f FOR f IN field_list
                             IF f.selector = fields.selector
                                AND (f.token_count = layouts.token_count) IS NOT FALSE]) > 0) AS selected,
       min(block_height) AS first_height, max(block_height) AS last_height
FROM layouts LEFT JOIN fields USING (log_id)
GROUP BY 1, 2, 3, 4, 5
