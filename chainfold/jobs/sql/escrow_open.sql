SELECT * EXCLUDE (closed_log_id, closed, outcome, closed_block) FROM escrows WHERE NOT closed
