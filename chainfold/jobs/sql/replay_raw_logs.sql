SELECT log_id, event_table, event_hash, contract_id, block_height, tx_hash, ts,
       coalesce(null_columns, 0) AS null_columns
FROM typed ANTI JOIN (
    SELECT 'pool_fee' AS event_table, indexer_log_hash AS event_hash FROM stored_fees
    UNION ALL
    SELECT 'bridge_deposit', indexer_log_hash FROM stored_deposits
) USING (event_table, event_hash)
