-- with registry as extended_registry
-- with logs as indexed_logs
FROM decoded WHERE bad_columns IS NULL
