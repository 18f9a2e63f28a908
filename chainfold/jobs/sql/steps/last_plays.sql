FROM plays QUALIFY recency = max(recency) OVER (PARTITION BY game_id, event_type)
