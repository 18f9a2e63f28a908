-- The events. The greater recency belongs to the later event.
SELECT *, (block_height, log_id) AS recency
FROM decoded JOIN start_heights USING (contract_id)
WHERE block_height >= start_height AND bad_columns IS NULL
QUALIFY log_id = min(log_id) OVER (PARTITION BY event_table, event_hash)
