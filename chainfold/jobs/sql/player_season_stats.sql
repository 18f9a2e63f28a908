SELECT player, game_type, count(*) AS games_played, count(*) FILTER (result = 'win') AS wins,
       count(*) FILTER (result = 'draw') AS draws, count(*) FILTER (result = 'loss') AS losses,
       0::BIGINT AS active_games,
       ((20000 * wins + games_played) // (2 * games_played) * 0.0001)::DECIMAL(5, 4) AS win_ratio,
       max(ts) AS last_result_ts
FROM player_results WHERE ts >= TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY player, game_type
