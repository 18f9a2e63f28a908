SELECT c.log_id, c.game_id, c.actor AS creator, c.betamount, c.betasset, c.game_type, c.name,
       max(l.actor) FILTER (l.event_type = 'joined') AS joined_by, max(l.winner) AS winner,
       max(l.resigner) AS resigner, max(l.timedout) AS timedout,
       max(l.actor) FILTER (l.event_type = 'move') AS last_move_by,
       max(l.cell) FILTER (l.event_type = 'move') AS last_move_cell,
       max(l.actor) FILTER (l.event_type = 'swap') AS last_swap_by,
       max(l.operation) AS last_swap_operation, max(l.color) AS last_swap_color,
       max(l.choice) AS last_swap_choice,
       (SELECT max(ts) FROM plays p WHERE p.game_id = c.game_id) AS last_event_ts,
       count(coalesce(l.winner, l.resigner, l.timedout)) + count(*) FILTER (l.event_type = 'draw') > 0 AS completed
FROM plays c LEFT JOIN last_plays l ON l.game_id = c.game_id
WHERE c.event_type = 'created'
GROUP BY c.log_id, c.game_id, c.actor, c.betamount, c.betasset, c.game_type, c.name
