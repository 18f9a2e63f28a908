WITH flows AS (
    SELECT contract_id, s['asset_in'] AS asset, n['amount_in'] AS amount FROM typed WHERE event_table = 'pool_swap'
    UNION ALL
    SELECT contract_id, s['asset_out'], -n['amount_out'] FROM typed WHERE event_table = 'pool_swap'
    UNION ALL
    SELECT contract_id, s['asset'],
           -coalesce(n['protocol_fee'], coalesce(n['node_share'], 0) + coalesce(n['network_credit'], 0))
    FROM typed WHERE event_table = 'pool_fee'
), traded AS (
    SELECT contract_id, sum(amount) FILTER (asset = s['asset0']) AS traded0,
           sum(amount) FILTER (asset = s['asset1']) AS traded1
    FROM typed JOIN flows USING (contract_id) WHERE event_table = 'pool_init' GROUP BY ALL
)
SELECT contract_id AS pool_contract,
       coalesce(sum(sign * n['amount0']), 0) + coalesce(any_value(traded0), 0) AS reserve0,
       coalesce(sum(sign * n['amount1']), 0) + coalesce(any_value(traded1), 0) AS reserve1,
       coalesce(sum(n['lp_minted']), 0) - coalesce(sum(n['lp_burned']), 0) AS total_lp
FROM typed
JOIN (VALUES ('pool_add', 1), ('pool_remove', -1)) signs(event_table, sign) USING (event_table)
LEFT JOIN traded USING (contract_id)
GROUP BY ALL
