SELECT p.log_id, p.lottery_id, l.name AS lottery_name, l.creator, l.asset, p.winner, p.amount,
       p.share AS share_percent, p.position, l.total_collected AS lottery_pool, l.executed_at,
       p.block_height, p.ts, p.tx_hash
FROM lottery_rows p JOIN lotteries l ON l.lottery_id = p.lottery_id WHERE p.event_type = 'payout'
