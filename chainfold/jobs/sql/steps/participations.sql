SELECT game_id, game_type, actor AS player FROM plays WHERE event_type = 'created'
UNION
SELECT game_id, c.game_type, j.actor FROM plays c JOIN plays j USING (game_id)
WHERE c.event_type = 'created' AND j.event_type = 'joined'
