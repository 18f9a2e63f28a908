SELECT m.log_id, m.game_id, m.actor, m.cell, m.block_height, m.ts, m.tx_hash,
       if(last_move_by = x_player, o_player, x_player) AS next_turn_player
FROM plays m LEFT JOIN unfinished_games g ON g.game_id = m.game_id
WHERE m.event_type = 'move'
