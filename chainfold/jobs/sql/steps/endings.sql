FROM plays WHERE event_type IN ('won', 'resign', 'timeout', 'draw')
