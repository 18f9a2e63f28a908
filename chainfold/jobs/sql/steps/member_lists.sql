SELECT project_id, list(member ORDER BY member NULLS LAST) FILTER (active) AS active_members,
       list(member ORDER BY member NULLS LAST) AS members
FROM memberships GROUP BY ALL
