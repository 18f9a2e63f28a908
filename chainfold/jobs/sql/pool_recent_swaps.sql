SELECT row_number() OVER (ORDER BY recency DESC)::INTEGER AS place, log_id, contract_id AS pool_contract,
       s['asset_in'] AS asset_in, s['asset_out'] AS asset_out, n['amount_in'] AS amount_in,
       n['amount_out'] AS amount_out, s['recipient'] AS recipient, tx_hash, block_height, ts
FROM typed WHERE event_table = 'pool_swap' QUALIFY place <= 100
