SELECT contract_id AS pool_contract, span, count(*) AS swap_count,
       sum(n['amount_in']) AS total_volume_in, sum(n['amount_out']) AS total_volume_out
FROM typed JOIN spans ON ts > since WHERE event_table = 'pool_swap' GROUP BY ALL
