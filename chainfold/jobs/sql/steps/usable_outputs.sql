SELECT DISTINCT ON (id) * FROM contract_outputs
WHERE block_height IS NOT NULL AND contract_id IS NOT NULL
