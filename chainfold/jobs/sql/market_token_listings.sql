SELECT log_id, i['listing_id'] AS listing_id, s['seller'] AS seller, s['token_contract'] AS token_contract,
       rtrim(rtrim(greatest(listed - coalesce(p.taken, 0), 0)::VARCHAR, '0'), '.') AS amount,
       s['price_per_unit'] AS price_per_unit, s['payment_token'] AS payment_token,
       i['expiration_block'] AS expiration_block,
       if(d.id IS NULL, coalesce(p.taken, 0) < listed, false) AS active, contract_id, block_height, ts
FROM (SELECT *, try_cast(trim(s['amount'], (FROM blanks)) AS DECIMAL(38, 6)) AS listed FROM typed)
LEFT JOIN market_facts p ON p.kind = 'token_bought' AND p.id = i['listing_id']
LEFT JOIN market_facts d ON d.kind = 'token_delisted' AND d.id = i['listing_id']
WHERE event_table = 'market_token_listed'
