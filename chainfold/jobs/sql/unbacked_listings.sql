SELECT *, listed_amount - held_amount AS shortfall
FROM (
    SELECT *, (
        SELECT greatest(sum(if(to_addr = seller, amount, 0) - if(from_addr = seller, amount, 0)), 0)
        FROM all_nft_moves m WHERE m.contract_id = l.nft_contract AND m.token_id = l.token_id
    ) AS held_amount
    FROM (
        SELECT seller, nft_contract, token_id, count(*) AS open_listings, sum(amount) AS listed_amount
        FROM listings WHERE active AND seller || nft_contract || token_id IS NOT NULL GROUP BY ALL
    ) l
)
WHERE shortfall > 0
