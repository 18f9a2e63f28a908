SELECT log_id, 'in' AS direction, i['project_id'] AS project_id, s['added_by'] AS account,
       n['amount'] AS amount, s['asset'] AS asset, b['to_stake'] AS stake_related, block_height
FROM typed WHERE event_table = 'dao_funds_added'
UNION ALL
SELECT log_id, 'out', i['project_id'], s['to_address'], n['amount'], s['asset'], b['from_stake'], block_height
FROM typed WHERE event_table = 'dao_funds_removed'
