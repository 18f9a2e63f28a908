SELECT q.*, d.event_table, coalesce(d.bad_columns, []) AS bad_columns,
       CASE WHEN d.event_table IS NULL THEN 'unmapped'
            WHEN d.bad_columns IS NOT NULL THEN 'rejected'
            WHEN q.block_height < start_height THEN 'early'
            WHEN q.log_id IN (SELECT log_id FROM typed) THEN 'released'
            ELSE 'duplicate' END AS outcome
FROM earlier_rejects q
LEFT JOIN decoded d USING (log_id)
LEFT JOIN start_heights h ON h.contract_id = q.contract_id
