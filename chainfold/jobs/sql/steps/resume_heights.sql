SELECT contract_id, greatest(max(block_height), start_height) AS resume_height
FROM start_heights LEFT JOIN stored_logs USING (contract_id)
GROUP BY contract_id, start_height
