SELECT player, count(*) AS total_games, count(*) FILTER (outcome = 'won') AS wins,
       count(*) FILTER (outcome = 'resign') AS resigns, count(*) FILTER (outcome = 'timeout') AS timeouts,
       count(*) FILTER (outcome = 'draw') AS draws, count(*) FILTER (outcome IS NULL) AS active_games
FROM (SELECT DISTINCT game_id, actor AS player FROM plays WHERE event_type IN ('created', 'joined'))
LEFT JOIN (
    SELECT game_id, coalesce(winner, resigner, timedout) AS player, event_type AS outcome FROM endings
    UNION ALL
    SELECT game_id, actor, 'draw' FROM plays
    WHERE event_type = 'created' AND game_id IN (SELECT game_id FROM endings WHERE event_type = 'draw')
) USING (game_id, player)
GROUP BY ALL
