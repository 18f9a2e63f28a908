-- Each routed log with its columns in maps by name: texts in s, amounts in n, ids in i, flags in b.
SELECT r.* EXCLUDE (field_list, tokens), v.* EXCLUDE (log_id),
       sha256(r.block_height || ':' || r.tx_hash || ':' || r.log) AS event_hash
FROM routed r LEFT JOIN (
    SELECT log_id,
           map_from_entries(list((name, text)) FILTER (kind = 'string')) AS s,
           map_from_entries(list((name, number)) FILTER (kind = 'numeric')) AS n,
           map_from_entries(list((name, try_cast(number AS BIGINT))) FILTER (kind = 'bigint')) AS i,
           map_from_entries(list((name, flag)) FILTER (kind IN ('bool', 'boolean'))) AS b,
           list_sort(list(name) FILTER (bad)) AS bad_columns,
           count(text) AS filled_columns,
           (count(*) - count(text))::INTEGER AS null_columns
    FROM field_values GROUP BY log_id
) v USING (log_id)
