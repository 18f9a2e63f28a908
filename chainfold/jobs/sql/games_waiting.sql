SELECT log_id, game_id, actor AS creator, betamount, betasset, game_type, fmcosts, name,
       block_height AS created_block
FROM plays c
WHERE event_type = 'created' AND NOT EXISTS (
    FROM plays p WHERE p.game_id = c.game_id AND p.event_type NOT IN ('created', 'move', 'swap'))
