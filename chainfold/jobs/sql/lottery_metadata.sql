SELECT i['lottery_id'] AS lottery_id, s['metadata'] AS metadata, block_height, ts, tx_hash
FROM typed WHERE event_table = 'lottery_metadata'
QUALIFY recency = max(recency) OVER (PARTITION BY lottery_id)
