WITH succeeded AS (FROM usable_outputs WHERE results[1].ok)
SELECT o.*, c.*,
       CASE WHEN action = 'swap' THEN 'pool_swap'
            WHEN action IN ('deposit', 'add_liquidity') THEN 'pool_add'
            WHEN action IN ('withdrawal', 'remove_liquidity') THEN 'pool_remove'
            WHEN action = 'init' THEN 'pool_init'
            WHEN action = 'register_pool' THEN 'router_register' END AS event_table
FROM (
    SELECT id AS output_id, contract_id, block_height, try_cast(results[1].ret AS JSON) AS r,
           unnest(inputs) AS input, (generate_subscripts(inputs, 1) - 1)::INTEGER AS input_pos
    FROM succeeded
    WHERE contract_id IN (
        SELECT contract_id FROM succeeded WHERE coalesce(list_count(results[1].logs), 0) = 0)
) o
JOIN calls c ON o.input IS NOT NULL AND c.tx_id = split_part(o.input, '-', 1)
