SELECT contract_id, token_id, minted - burned AS current_supply, minted AS total_minted
FROM (
    SELECT contract_id, token_id, coalesce(sum(amount) FILTER (from_addr = ''), 0) AS minted,
           coalesce(sum(amount) FILTER (to_addr = ''), 0) AS burned
    FROM nft_moves GROUP BY ALL
)
