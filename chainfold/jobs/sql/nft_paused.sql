SELECT contract_id, paused FROM latest_pauses SEMI JOIN collections USING (contract_id) WHERE app = 'nft'
