SELECT log_id, contract_id, s['name'] AS name, s['symbol'] AS symbol, i['decimals'] AS decimals,
       n['max_supply'] AS max_supply, s['owner'] AS owner, block_height AS init_block, ts AS init_ts
FROM typed WHERE event_table = 'token_init'
