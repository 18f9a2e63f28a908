SELECT t.* REPLACE (coalesce(o.owner, t.owner) AS owner),
       coalesce(current_supply, 0) AS current_supply, coalesce(paused, false) AS paused
FROM token_inits t
LEFT JOIN token_supplies u ON u.contract_id = t.contract_id
LEFT JOIN latest_owners o ON o.contract_id = t.contract_id AND o.app = 'token'
LEFT JOIN latest_pauses p ON p.contract_id = t.contract_id AND p.app = 'token'
