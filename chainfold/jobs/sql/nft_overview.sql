SELECT c.* REPLACE (coalesce(o.owner, c.owner) AS owner), coalesce(token_count, 0) AS token_count,
       coalesce(total_minted, 0) AS total_minted, coalesce(total_burned, 0) AS total_burned,
       coalesce(paused, false) AS paused
FROM collections c
LEFT JOIN collection_totals t ON t.contract_id = c.contract_id
LEFT JOIN latest_owners o ON o.contract_id = c.contract_id AND o.app = 'nft'
LEFT JOIN latest_pauses p ON p.contract_id = c.contract_id AND p.app = 'nft'
