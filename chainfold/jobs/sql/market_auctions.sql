SELECT log_id, i['auction_id'] AS auction_id, s['seller'] AS seller, s['nft_contract'] AS nft_contract,
       s['token_id'] AS token_id, n['amount'] AS amount, s['auction_type'] AS auction_type,
       s['start_price'] AS start_price, s['end_price'] AS end_price, i['start_block'] AS start_block,
       i['end_block'] AS end_block, p.last_s['bidder'] AS high_bidder, p.last_s['bid_amount'] AS high_bid,
       e.id IS NOT NULL AS settled, e.id IS NULL AND c.id IS NULL AS active, contract_id, block_height, ts
FROM typed
LEFT JOIN market_facts p ON p.kind = 'bid_placed' AND p.id = i['auction_id']
LEFT JOIN market_facts e ON e.kind = 'auction_settled' AND e.id = i['auction_id']
LEFT JOIN market_facts c ON c.kind = 'auction_cancelled' AND c.id = i['auction_id']
WHERE event_table = 'market_auction_created'
