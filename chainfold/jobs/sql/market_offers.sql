SELECT log_id, i['offer_id'] AS offer_id, s['buyer'] AS buyer, s['nft_contract'] AS nft_contract,
       s['token_id'] AS token_id, greatest(n['amount'] - coalesce(a.taken, 0), 0) AS amount,
       s['price_per_unit'] AS price_per_unit, s['payment_token'] AS payment_token,
       i['expiration_block'] AS expiration_block, b['is_collection'] AS is_collection,
       if(c.id IS NULL, coalesce(a.taken, 0) < n['amount'], false) AS active, contract_id, block_height, ts
FROM typed
LEFT JOIN market_facts a ON a.kind = 'offer_accepted' AND a.id = i['offer_id']
LEFT JOIN market_facts c ON c.kind = 'offer_cancelled' AND c.id = i['offer_id']
WHERE event_table = 'market_offer_made'
