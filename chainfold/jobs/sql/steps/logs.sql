FROM stored_logs
