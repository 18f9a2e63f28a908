SELECT player, game_type, count(*) AS games_played, count(*) FILTER (result = 'win') AS wins,
       count(*) FILTER (result = 'draw') AS draws, count(*) FILTER (result = 'loss') AS losses,
       count(*) - count(result) AS active_games,
       ((20000 * wins + games_played) // (2 * games_played) * 0.0001)::DECIMAL(5, 4) AS win_ratio,
       max(ts) AS last_result_ts
FROM (
    SELECT p.*, r.result, r.ts FROM participations p LEFT JOIN player_results r
        ON r.game_id = p.game_id AND r.player = p.player AND r.game_type IS NOT DISTINCT FROM p.game_type
)
GROUP BY player, game_type HAVING count(result) > 0
