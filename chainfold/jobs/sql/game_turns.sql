WITH openings AS (
    SELECT g.*, coalesce(g.game_type NOT IN (3, 6), true) AS plain,
           count(*) FILTER (operation = 'place') AS places, count(*) FILTER (operation = 'add') AS adds,
           count(*) FILTER (operation = 'choose') AS chooses, count(*) FILTER (operation = 'color') AS colors,
           last(choice ORDER BY recency) FILTER (operation = 'choose' AND choice IS NOT NULL) AS chosen
    FROM unfinished_games g LEFT JOIN plays w ON w.event_type = 'swap' AND w.game_id = g.game_id
    GROUP BY ALL
)
SELECT log_id, game_id, game_type, creator, joiner, x_player, o_player, last_move_by, last_move_ts,
       CASE WHEN last_move_by = x_player THEN o_player
            WHEN last_move_by IS NOT NULL OR plain OR places = 0 THEN x_player
            WHEN colors > 0 OR chosen IN ('swap', 'stay') THEN o_player
            WHEN chosen = 'add' AND adds >= 2 THEN x_player
            WHEN chosen = 'add' OR places >= 3 THEN o_player
            ELSE x_player END AS next_turn_player,
       CASE WHEN plain OR colors > 0 OR chosen IN ('swap', 'stay') THEN 'm'
            WHEN places < 3 THEN 's_1'
            WHEN chosen = 'add' AND adds >= 2 THEN 's_3'
            WHEN chooses = 0 OR chosen = 'add' THEN 's_2'
            ELSE 'm' END AS movetype,
       betamount, betasset, fmcosts, name
FROM openings
