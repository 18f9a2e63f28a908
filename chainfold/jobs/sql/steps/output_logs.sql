-- log_id counts in output order.
SELECT row_number() OVER (ORDER BY output_height, output_id, result_pos, log_pos) AS log_id,
       l.* EXCLUDE (input), coalesce(l.input, l.output_id) AS tx_hash,
       coalesce(t.anchr_height, l.output_height) AS block_height,
       if(t.anchr_height IS NULL, 'output', 'transaction') AS height_source
FROM (
    SELECT id AS output_id, block_height AS output_height, contract_id, inputs[place] AS input,
           (place - 1)::INTEGER AS result_pos, unnest(result.logs) AS log,
           (generate_subscripts(result.logs, 1) - 1)::INTEGER AS log_pos
    FROM (
        SELECT *, unnest(results) AS result, generate_subscripts(results, 1) AS place
        FROM usable_outputs
    )
) l
LEFT JOIN (SELECT DISTINCT id, anchr_height FROM transaction_pool) t
    ON l.input IS NOT NULL AND t.id = split_part(l.input, '-', 1)
WHERE l.log IS NOT NULL
