SELECT contract_id AS pool_contract, s['provider'] AS provider,
       sum(coalesce(n['lp_minted'], -n['lp_burned'], 0)) AS lp_balance
FROM typed WHERE event_table IN ('pool_add', 'pool_remove') GROUP BY ALL
