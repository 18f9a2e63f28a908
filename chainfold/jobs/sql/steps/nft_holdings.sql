SELECT contract_id, account, token_id, sum(signed) AS balance
FROM (SELECT *, unnest([to_addr, from_addr]) AS account, unnest([amount, -amount]) AS signed FROM nft_moves)
WHERE account <> '' GROUP BY ALL HAVING balance > 0
