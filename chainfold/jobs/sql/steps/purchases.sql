SELECT j.log_id, j.participant, j.lottery_id, l.name AS lottery_name, j.tickets, j.paid, j.asset,
       j.ticket_start, j.ticket_end, j.block_height, j.ts, l.is_executed, p.log_id IS NOT NULL AS is_winner,
       p.amount AS win_amount, p.position AS win_position
FROM lottery_rows j
JOIN lotteries l ON l.lottery_id = j.lottery_id
LEFT JOIN lottery_rows p
    ON p.event_type = 'payout' AND p.lottery_id = j.lottery_id AND p.winner = j.participant
WHERE j.event_type = 'joined'
