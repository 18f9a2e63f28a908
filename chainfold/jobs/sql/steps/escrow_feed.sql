SELECT log_id, event_table[8:] AS event_type, i['escrow_id'] AS escrow_id, s['payer'] AS payer,
       s['payee'] AS payee, s['arbitrator'] AS arbitrator, n['amount'] AS amount, s['asset'] AS asset,
       s['role'] AS role, s['address'] AS address, s['decision'] AS decision, s['outcome'] AS outcome,
       block_height
FROM typed WHERE event_table ^@ 'escrow_'
