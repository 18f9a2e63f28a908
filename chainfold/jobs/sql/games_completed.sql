SELECT * EXCLUDE (completed) FROM games WHERE completed
