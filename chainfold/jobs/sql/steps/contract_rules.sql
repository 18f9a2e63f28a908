SELECT address AS contract_id, * FROM rules WHERE address <> ''
UNION ALL
SELECT g.contract_id, r.* FROM registry g JOIN rules r USING (discover_event)
WHERE r.discover_event <> ''
