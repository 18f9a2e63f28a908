SELECT *, if(reversed, joiner, creator) AS x_player, if(reversed, creator, joiner) AS o_player
FROM (
    SELECT c.log_id, c.game_id, c.game_type, c.betamount, c.betasset, c.fmcosts, c.name,
           c.actor AS creator, j.actor AS joiner, m.actor AS last_move_by, m.ts AS last_move_ts,
           lower(j.fmp) = 'true' OR c.game_type IN (3, 6) AND EXISTS (
               FROM plays w
               WHERE w.game_id = c.game_id AND (w.choice = 'swap' OR w.operation = 'color' AND w.color = 2)
           ) AS reversed
    FROM plays c
    LEFT JOIN last_plays j ON j.event_type = 'joined' AND j.game_id = c.game_id
    LEFT JOIN last_plays m ON m.event_type = 'move' AND m.game_id = c.game_id
    WHERE c.event_type = 'created' AND NOT EXISTS (FROM endings e WHERE e.game_id = c.game_id)
)
