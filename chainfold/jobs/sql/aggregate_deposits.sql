SELECT count(*) AS row_count, count(DISTINCT recipient) AS recipients, count(amount) AS amount_count,
       sum(amount) AS amount_sum, min(amount) AS amount_min, max(amount) AS amount_max,
       avg(amount) AS amount_avg, stddev_samp(amount) AS amount_stddev
FROM stored_deposits WHERE indexer_block_height > 0 AND sender <> ''
