SELECT log_id, actor AS player, event_type AS action, game_id, block_height
FROM plays WHERE event_type IN ('created', 'joined', 'move', 'swap')
