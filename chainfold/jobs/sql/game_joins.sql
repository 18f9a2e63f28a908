SELECT j.log_id, c.log_id AS created_log_id, j.game_id, j.actor, j.fmp, j.block_height, j.ts, j.tx_hash,
       c.actor AS game_creator, c.name AS game_name
FROM plays j LEFT JOIN plays c ON c.event_type = 'created' AND c.game_id = j.game_id
WHERE j.event_type = 'joined'
