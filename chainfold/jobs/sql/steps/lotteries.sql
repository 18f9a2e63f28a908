SELECT c.log_id, x.log_id AS executed_log_id, c.lottery_id, c.creator, c.name, c.created_at, c.deadline,
       c.burn AS burn_percent, c.ticket AS ticket_price, c.asset, c.winners AS winner_count,
       c.shares AS winner_shares, c.donation_account, c.donation_percent, c.block_height AS created_block,
       c.ts AS created_ts, coalesce(j.buyers, 0) AS unique_participants,
       coalesce(j.tickets, 0) AS total_tickets_sold, coalesce(j.paid, 0) AS total_collected,
       x.executed_at IS NOT NULL AS is_executed,
       coalesce(is_executed OR c.deadline < 1776643200, false) AS is_closed,
       coalesce(NOT is_executed AND c.deadline > 1776643200, false) AS is_active,
       x.pool, x.burned, x.donated, x.draw_value, x.executed_at, x.block_height AS executed_block,
       x.ts AS executed_ts, p.winners, p.winner_amounts, p.total_paid_to_winners
FROM lottery_rows c
LEFT JOIN lottery_rows x ON x.event_type = 'executed' AND x.lottery_id = c.lottery_id
LEFT JOIN (
    SELECT lottery_id, count(DISTINCT participant) AS buyers, sum(tickets) AS tickets, sum(paid) AS paid
    FROM lottery_rows WHERE event_type = 'joined' GROUP BY ALL
) j ON j.lottery_id = c.lottery_id
LEFT JOIN (
    SELECT lottery_id, list(winner ORDER BY position NULLS LAST, log_id) AS winners,
           list(amount ORDER BY position NULLS LAST, log_id) AS winner_amounts,
           sum(amount) AS total_paid_to_winners
    FROM lottery_rows WHERE event_type = 'payout' GROUP BY ALL
) p ON p.lottery_id = c.lottery_id
WHERE c.event_type = 'created'
