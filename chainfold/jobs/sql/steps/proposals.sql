SELECT c.log_id, coalesce(x.i['project_id'], r.i['project_id'], c.i['project_id']) AS project_id,
       c.i['proposal_id'] AS proposal_id, c.s['created_by'] AS created_by, c.block_height AS created_block,
       coalesce(p.s['name'], c.s['name']) AS name,
       coalesce(p.s['description'], c.s['description']) AS description,
       coalesce(p.s['metadata'], c.s['metadata']) AS metadata, coalesce(p.s['url'], c.s['url']) AS url,
       coalesce(p.s['options'], c.s['options']) AS options, coalesce(p.s['payouts'], c.s['payouts']) AS payouts,
       coalesce(p.s['outcomeMeta'], c.s['outcome_meta']) AS outcome_meta,
       coalesce(p.n['durationHours'], c.n['duration_hours']) AS duration_hours, c.b['is_poll'] AS is_poll,
       t.s['state'] AS state, t.block_height AS state_block, x.i['ready_at'] AS ready_at,
       x.block_height AS ready_block, r.s['result'] AS result, r.block_height AS result_block
FROM typed c
LEFT JOIN patches p ON p.target = 'proposal' AND p.id = c.i['proposal_id']
LEFT JOIN proposal_news t ON t.kind = 'state' AND t.proposal_id = c.i['proposal_id']
LEFT JOIN proposal_news x ON x.kind = 'ready' AND x.proposal_id = c.i['proposal_id']
LEFT JOIN proposal_news r ON r.kind = 'result' AND r.proposal_id = c.i['proposal_id']
WHERE c.event_table = 'dao_proposal_created'
