SELECT * EXCLUDE (block_height) FROM latest_approvals
