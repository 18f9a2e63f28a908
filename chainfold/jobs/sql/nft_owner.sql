SELECT contract_id, owner FROM latest_owners SEMI JOIN collections USING (contract_id) WHERE app = 'nft'
