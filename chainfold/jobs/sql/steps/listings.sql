SELECT log_id, i['listing_id'] AS listing_id, s['seller'] AS seller, s['nft_contract'] AS nft_contract,
       s['token_id'] AS token_id, greatest(n['amount'] - coalesce(b.taken, 0), 0) AS amount,
       coalesce(u.last_s['new_price'], s['price_per_unit']) AS price_per_unit,
       s['payment_token'] AS payment_token, i['expiration_block'] AS expiration_block,
       if(d.id IS NULL, coalesce(b.taken, 0) < n['amount'], false) AS active, contract_id, block_height, ts
FROM typed
LEFT JOIN market_facts b ON b.kind = 'bought' AND b.id = i['listing_id']
LEFT JOIN market_facts u ON u.kind = 'listing_updated' AND u.id = i['listing_id']
LEFT JOIN market_facts d ON d.kind = 'delisted' AND d.id = i['listing_id']
WHERE event_table = 'market_listed'
