SELECT i['project_id'] AS project_id, s['member'] AS member, event_table = 'dao_member_joined' AS active,
       event_table[12:] AS last_action, block_height AS last_event_block
FROM typed WHERE event_table IN ('dao_member_joined', 'dao_member_left')
QUALIFY recency = max(recency) OVER (PARTITION BY project_id, member)
