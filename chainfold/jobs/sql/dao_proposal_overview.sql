SELECT p.* EXCLUDE (created_block), member, coalesce(active, false) AS member_active, last_action,
       last_event_block, coalesce(active_members, []) AS active_members, coalesce(members, []) AS members
FROM proposals p
LEFT JOIN memberships m ON m.project_id = p.project_id
LEFT JOIN member_lists l ON l.project_id = p.project_id
