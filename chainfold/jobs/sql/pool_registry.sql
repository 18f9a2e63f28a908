SELECT log_id, contract_id AS pool_contract, s['asset0'] AS asset0, s['asset1'] AS asset1,
       n['fee_bps'] AS fee_bps, block_height AS init_block, ts AS init_ts
FROM typed WHERE event_table = 'pool_init'
