SELECT span, count(indexer_id) AS deposit_count, coalesce(sum(amount), 0) AS total_amount
FROM spans LEFT JOIN stored_deposits ON indexer_ts > since WHERE span <> 'all' GROUP BY ALL
