SELECT log_id, contract_id, s['token_id'] AS token_id, i['max_supply'] AS max_supply,
       s['soulbound'] = 'true' AS soulbound, block_height, ts AS created_ts,
       EXISTS (
           FROM typed p WHERE p.event_table = 'nft_properties_set' AND p.contract_id = t.contract_id
                          AND p.s['token_id'] = t.s['token_id']
       ) AS has_properties
FROM typed t SEMI JOIN collections USING (contract_id) WHERE event_table = 'nft_token_created'
