SELECT split_part(event_table, '_', 1) AS app, contract_id,
       last(split_part(event_table, '_', 2) ORDER BY recency) = 'paused' AS paused
FROM typed WHERE event_table IN ('token_paused', 'token_unpaused', 'nft_paused', 'nft_unpaused')
GROUP BY ALL
