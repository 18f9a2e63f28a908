SELECT contract_id, coalesce(first(from_block_height ORDER BY rule_no), 0) AS start_height
FROM contract_rules GROUP BY ALL
