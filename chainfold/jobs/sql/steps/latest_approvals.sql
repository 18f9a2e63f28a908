SELECT contract_id, s['owner'] AS owner, s['spender'] AS spender, n['amount'] AS allowance, block_height
FROM typed WHERE event_table = 'token_approval'
QUALIFY recency = max(recency) OVER (PARTITION BY contract_id, owner, spender)
