SELECT log_id, i['bundle_id'] AS bundle_id, s['seller'] AS seller, s['nft_contract'] AS nft_contract,
       i['item_count'] AS item_count, s['price'] AS price,
       NOT EXISTS (
           FROM market_facts WHERE kind IN ('bundle_bought', 'bundle_delisted') AND id = i['bundle_id']
       ) AS active,
       contract_id, block_height, ts
FROM typed WHERE event_table = 'market_bundle_listed'
