SELECT count(*) AS total_lotteries, count(*) FILTER (is_executed) AS completed_lotteries,
       count(*) FILTER (NOT is_closed) AS active_lotteries, coalesce(sum(total_collected), 0) AS total_volume,
       coalesce(sum(burned), 0) AS total_burned, coalesce(sum(donated), 0) AS total_donated,
       coalesce(sum(total_tickets_sold), 0) AS total_tickets_sold, count(DISTINCT creator) AS unique_creators,
       (SELECT count(DISTINCT participant) FROM lottery_rows) AS unique_participants
FROM lotteries
