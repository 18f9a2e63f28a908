SELECT contract_id, discover_event FROM discovered_contracts
UNION ALL
SELECT contract_id, discover_event FROM discoveries
