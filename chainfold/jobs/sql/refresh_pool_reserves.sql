-- with registry as extended_registry
-- with logs as stored_and_indexed_logs
FROM pool_reserves
