SELECT log_id, i['proposal_id'] AS proposal_id, s['voter'] AS voter, s['choices'] AS choices,
       n['weight'] AS weight, block_height
FROM typed WHERE event_table = 'dao_vote_cast'
