SELECT contract_id, account, sum(amount) AS balance
FROM (
    SELECT contract_id, unnest([s['to_addr'], s['from_addr']]) AS account,
           unnest([n['amount'], -n['amount']]) AS amount
    FROM typed WHERE event_table = 'token_transfer'
)
WHERE account <> '' GROUP BY ALL HAVING balance > 0
