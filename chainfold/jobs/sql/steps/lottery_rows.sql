SELECT log_id, event_table[9:] AS event_type, i['lottery_id'] AS lottery_id, s['creator'] AS creator,
       s['name'] AS name, i['created_at'] AS created_at, i['deadline'] AS deadline, n['burn'] AS burn,
       n['ticket'] AS ticket, s['asset'] AS asset, i['winners'] AS winners, s['shares'] AS shares,
       s['donation_account'] AS donation_account, n['donation_percent'] AS donation_percent,
       s['participant'] AS participant, n['tickets'] AS tickets, n['paid'] AS paid,
       i['ticket_start'] AS ticket_start, i['ticket_end'] AS ticket_end, n['pool'] AS pool,
       n['burned'] AS burned, n['donated'] AS donated, n['draw_value'] AS draw_value,
       if(event_type = 'executed', n['tickets'], NULL) AS total_tickets, i['participants'] AS participants,
       i['executed_at'] AS executed_at, s['winner'] AS winner, n['amount'] AS amount, n['share'] AS share,
       i['position'] AS position, s['recipient'] AS recipient, n['percent'] AS percent, block_height, ts,
       tx_hash
FROM typed WHERE event_table ^@ 'lottery_' AND event_table <> 'lottery_metadata'
