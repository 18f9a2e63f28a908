SELECT *, kind <> 'string' AND text IS NOT NULL AND number IS NULL AND flag IS NULL AS bad
FROM (
    SELECT *,
           CASE WHEN kind NOT IN ('numeric', 'bigint') OR text IS NULL THEN NULL
                WHEN NOT regexp_full_match(if(parse_mode = 'json', bare, text),
                                           '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    THEN if(parse_mode = 'csv', 0, NULL)
                WHEN kind = 'numeric' OR try_cast(bare AS DECIMAL(38, 18)) = try_cast(bare AS BIGINT)
                    THEN try_cast(bare AS DECIMAL(38, 6)) END AS number,
           CASE WHEN kind = 'bool' THEN text IN ('1', 't', 'T', 'TRUE', 'true', 'True')
                WHEN kind <> 'boolean' THEN NULL
                WHEN lower(bare) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
                WHEN lower(bare) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS flag
    FROM (SELECT *, trim(text, (FROM blanks)) AS bare FROM field_texts)
)
