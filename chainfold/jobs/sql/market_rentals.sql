SELECT log_id, i['rental_id'] AS rental_id, s['owner'] AS owner, s['nft_contract'] AS nft_contract,
       s['token_id'] AS token_id, r.last_s['renter'] AS renter, r.last_i['until_block'] AS end_block,
       d.id IS NULL AS active, contract_id, block_height, ts
FROM typed
LEFT JOIN market_facts r ON r.kind = 'rented' AND r.id = i['rental_id']
LEFT JOIN market_facts d ON d.kind = 'rental_delisted' AND d.id = i['rental_id']
WHERE event_table = 'market_rental_listed'
