SELECT coalesce(max(block_height), 0) AS latest_block_height,
       coalesce(max(ts), TIMESTAMPTZ '2026-04-20 00:00:00+00') AS last_update,
       count(DISTINCT contract_address) AS tracked_contracts, count(*) AS total_logs
FROM contract_logs
