SELECT contract_id, owner FROM latest_owners WHERE app = 'token'
