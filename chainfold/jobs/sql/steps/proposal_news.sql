-- The latest state, ready and result event of each proposal.
SELECT event_table[14:] AS kind, i['proposal_id'] AS proposal_id, s, i, block_height
FROM typed WHERE event_table IN ('dao_proposal_state', 'dao_proposal_ready', 'dao_proposal_result')
QUALIFY recency = max(recency) OVER (PARTITION BY kind, proposal_id)
