SELECT * EXCLUDE (won, spent), total_winnings - total_spent AS net_profit,
       ((20000 * lotteries_won + lotteries_entered) // (2 * lotteries_entered) * 0.01)::DECIMAL(5, 2)
           AS win_rate_percent,
       (if(spent > 0, sign(won) * ((200 * abs(won) + spent) // (2 * spent)), 0)::DECIMAL(35, 0) * 0.01)
           ::DECIMAL(38, 2) AS roi_multiplier
FROM (
    SELECT participant AS address, count(DISTINCT lottery_id) AS lotteries_entered,
           count(DISTINCT lottery_id) FILTER (is_winner) AS lotteries_won,
           sum(tickets) AS total_tickets_purchased, sum(paid) AS total_spent,
           coalesce(sum(win_amount), 0) AS total_winnings,
           replace(total_winnings::VARCHAR, '.', '')::HUGEINT AS won,
           replace(total_spent::VARCHAR, '.', '')::HUGEINT AS spent
    FROM purchases GROUP BY participant
)
