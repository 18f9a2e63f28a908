WITH boards AS (
    SELECT c.log_id, c.game_id, c.game_type, c.actor AS creator, j.actor AS joiner,
           regexp_full_match(j.fmp, '\d+(\.\d+)?') AND try_cast(j.fmp AS DOUBLE) > 0
           OR c.game_type IN (3, 6) AND EXISTS (
               FROM plays w WHERE w.game_id = c.game_id AND w.choice = 'swap' AND w.actor IN (c.actor, j.actor)
           ) AS reversed
    FROM plays c LEFT JOIN last_plays j ON j.event_type = 'joined' AND j.game_id = c.game_id
    WHERE c.event_type = 'created' AND c.game_type BETWEEN 1 AND 6
), cells AS (
    SELECT * EXCLUDE (reversed), if(reversed, joiner, creator) AS x_player,
           if(reversed, creator, joiner) AS o_player, [3, 7, 15, 5, 5, 15][game_type] AS width,
           [3, 6, 15, 5, 5, 15][game_type] AS height, unnest(range(width * height)) AS cell
    FROM boards
)
SELECT cells.* EXCLUDE (cell),
       string_agg(CASE mover WHEN x_player THEN '1' WHEN o_player THEN '2' ELSE '0' END, '' ORDER BY cell)
           AS board_string
FROM cells LEFT JOIN (
    SELECT game_id, cell, last(actor ORDER BY recency) AS mover
    FROM plays WHERE event_type = 'move' GROUP BY ALL
) USING (game_id, cell)
GROUP BY ALL
