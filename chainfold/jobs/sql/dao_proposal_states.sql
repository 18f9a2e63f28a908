SELECT proposal_id, s['state'] AS state, block_height AS state_block FROM proposal_news WHERE kind = 'state'
