SELECT contract_id, coalesce(sum(n['amount']) FILTER (s['from_addr'] = ''), 0)
                    - coalesce(sum(n['amount']) FILTER (s['to_addr'] = ''), 0) AS current_supply
FROM typed WHERE event_table = 'token_transfer' GROUP BY ALL
