SELECT contract_id, paused FROM latest_pauses WHERE app = 'token'
