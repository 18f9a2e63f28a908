SELECT * EXCLUDE (completed) FROM games WHERE NOT completed
