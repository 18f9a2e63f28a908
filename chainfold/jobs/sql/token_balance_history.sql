SELECT contract_id, account, from_height, lead(from_height) OVER heights AS until_height, change,
       sum(change) OVER heights AS balance
FROM (
    SELECT contract_id, account, block_height AS from_height, sum(amount) AS change
    FROM (
        SELECT contract_id, block_height, unnest([s['to_addr'], s['from_addr']]) AS account,
               unnest([n['amount'], -n['amount']]) AS amount
        FROM typed WHERE event_table = 'token_transfer'
    )
    WHERE account <> '' GROUP BY ALL HAVING change <> 0
)
WINDOW heights AS (PARTITION BY contract_id, account ORDER BY from_height)
