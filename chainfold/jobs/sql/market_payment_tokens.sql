SELECT DISTINCT ON (token) s['token'] AS token, event_table = 'market_payment_added' AS active,
       contract_id, block_height, ts
FROM typed WHERE event_table IN ('market_payment_added', 'market_payment_removed')
ORDER BY block_height DESC, active DESC, log_id DESC
