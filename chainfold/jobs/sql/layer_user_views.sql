SELECT contract_id, asset_in, count(*) OVER pair AS active_days, busiest_day, swap_count, volume_in
FROM (
    SELECT contract_id, s['asset_in'] AS asset_in, (ts AT TIME ZONE 'UTC')::DATE AS busiest_day,
           count(*) AS swap_count, sum(n['amount_in']) AS volume_in
    FROM typed WHERE event_table = 'pool_swap' GROUP BY ALL
)
WINDOW pair AS (PARTITION BY contract_id, asset_in)
QUALIFY row_number() OVER (pair ORDER BY swap_count DESC, busiest_day) = 1
