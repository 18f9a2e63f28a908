SELECT split_part(event_table, '_', 1) AS app, contract_id, last(s['new_owner'] ORDER BY recency) AS owner
FROM typed WHERE event_table IN ('token_owner_change', 'nft_owner_change') GROUP BY ALL
