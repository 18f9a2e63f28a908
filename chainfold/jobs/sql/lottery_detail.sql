SELECT log_id, executed_log_id, lottery_id, creator, name,
       (SELECT list(struct_pack(participant, tickets, paid, ticket_start, ticket_end, ts)
                    ORDER BY j.block_height, j.log_id)
        FROM lottery_rows j WHERE j.event_type = 'joined' AND j.lottery_id = l.lottery_id) AS participants,
       (SELECT list(struct_pack(winner, amount, share, position) ORDER BY p.position NULLS LAST, p.log_id)
        FROM lottery_rows p WHERE p.event_type = 'payout' AND p.lottery_id = l.lottery_id) AS winner_details
FROM lotteries l
