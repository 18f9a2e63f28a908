SELECT log_id, i['swap_id'] AS swap_id, s['proposer'] AS proposer, s['offered_nft'] AS offered_nft,
       s['wanted_nft'] AS wanted_nft,
       NOT EXISTS (
           FROM market_facts WHERE kind IN ('swap_accepted', 'swap_cancelled') AND id = i['swap_id']
       ) AS active,
       contract_id, block_height, ts
FROM typed WHERE event_table = 'market_swap_proposed'
