-- Each participation's last result.
SELECT p.*, e.ts,
       CASE WHEN event_type = 'draw' THEN 'draw'
            WHEN winner = player OR resigner <> player OR timedout <> player THEN 'win'
            WHEN winner <> player OR resigner = player OR timedout = player THEN 'loss' END AS result
FROM participations p JOIN endings e ON e.game_id = p.game_id
WHERE player IS NOT NULL AND result IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.game_id, p.game_type, player ORDER BY e.ts DESC, recency DESC) = 1
