SELECT contract_id, discover_event AS contract_type, block_height, discovered_at, false AS is_new
FROM discovered_contracts
UNION ALL
SELECT *, TIMESTAMPTZ '2026-05-08 00:00:00+00', true FROM discoveries
