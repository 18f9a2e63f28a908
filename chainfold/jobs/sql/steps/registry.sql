SELECT contract_id, discover_event FROM discovered_contracts
