SELECT log_id, contract_id, s['name'] AS name, s['symbol'] AS symbol, s['base_uri'] AS base_uri,
       s['owner'] AS owner, block_height AS init_block, ts AS init_ts
FROM typed WHERE event_table = 'nft_init' AND ts >= TIMESTAMPTZ '2026-03-11 00:00:00+00'
