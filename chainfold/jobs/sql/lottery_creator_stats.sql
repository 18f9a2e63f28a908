SELECT creator, count(*) AS lotteries_created, count(*) FILTER (is_executed) AS lotteries_completed,
       count(*) FILTER (NOT is_closed) AS lotteries_active, sum(total_collected) AS total_volume,
       coalesce(sum(burned) FILTER (is_executed), 0) AS total_burned,
       coalesce(sum(donated) FILTER (is_executed), 0) AS total_donated,
       sum(unique_participants)::BIGINT AS total_participants
FROM lotteries GROUP BY ALL
