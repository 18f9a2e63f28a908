SELECT log_id, (generate_subscripts(ids, 1) - 1)::INTEGER AS item_pos, contract_id,
       s['template_id'] AS template_id, unnest(ids) AS token_id, block_height, ts
FROM (
    SELECT *, [s['template_id']] || coalesce(try_cast(s['copy_ids'] AS JSON) ->> '$[*]', []) AS ids
    FROM typed SEMI JOIN collections USING (contract_id) WHERE event_table = 'nft_template_mint'
)
