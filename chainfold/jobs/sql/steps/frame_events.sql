-- with logs as frame_logs
FROM decoded WHERE bad_columns IS NULL
