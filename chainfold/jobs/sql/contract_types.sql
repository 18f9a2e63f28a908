SELECT contract_id, discover_event AS contract_type, block_height, discovered_at FROM discovered_contracts
