SELECT log_id, event_type, game_id, actor, fmp, cell, winner, resigner, timedout, operation, choice,
       color, block_height
FROM plays
