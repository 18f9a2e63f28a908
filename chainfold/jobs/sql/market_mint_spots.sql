SELECT log_id, i['listing_id'] AS listing_id, s['lister'] AS lister, s['nft_contract'] AS nft_contract,
       s['token_id'] AS token_id, n['max_spots'] AS max_spots, coalesce(p.taken, 0) AS sold,
       CASE WHEN d.id IS NOT NULL THEN false WHEN max_spots = 0 THEN true ELSE sold < max_spots END AS active,
       contract_id, block_height, ts
FROM typed
LEFT JOIN market_facts p ON p.kind = 'spot_bought' AND p.id = i['listing_id']
LEFT JOIN market_facts d ON d.kind = 'spots_delisted' AND d.id = i['listing_id']
WHERE event_table = 'market_spots_listed'
