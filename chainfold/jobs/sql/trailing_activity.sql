SELECT event_table, contract_id, span, count(*) AS event_count, sum(amount) AS total
FROM activity JOIN spans ON ts > since AND span <> 'all'
GROUP BY ALL
