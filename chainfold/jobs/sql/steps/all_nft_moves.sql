SELECT log_id, item_pos, contract_id, s['operator'] AS operator, s['from_addr'] AS from_addr,
       s['to_addr'] AS to_addr, token_id, amount, block_height, ts, tx_hash
FROM (
    SELECT *, 0 AS item_pos, s['token_id'] AS token_id, n['amount'] AS amount
    FROM typed WHERE event_table = 'nft_single'
    UNION ALL BY NAME
    SELECT *, ids[item_pos] AS token_id, try_cast(amounts[item_pos] AS DECIMAL(38, 6)) AS amount
    FROM (
        SELECT *, unnest(generate_series(1, least(len(ids), len(amounts))))::INTEGER AS item_pos
        FROM (
            SELECT *, coalesce(try_cast(s['ids'] AS JSON) ->> '$[*]', []) AS ids,
                   coalesce(try_cast(s['amounts'] AS JSON) ->> '$[*]', []) AS amounts
            FROM typed WHERE event_table = 'nft_batch'
        )
    )
)
