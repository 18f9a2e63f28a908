SELECT contract_id, count(DISTINCT token_id) AS token_count,
       coalesce(sum(amount) FILTER (from_addr = ''), 0) AS total_minted,
       coalesce(sum(amount) FILTER (to_addr = ''), 0) AS total_burned
FROM nft_moves GROUP BY ALL
