SELECT event_table AS name, 'table' AS kind,
       (SELECT count(*) FROM typed t WHERE t.event_table = r.event_table) AS row_count,
       list_sort(list_distinct(flatten(list([f.name FOR f IN field_list])))) AS data_columns
FROM rules r GROUP BY event_table
UNION ALL SELECT 'contract_logs', 'table', count(*), NULL FROM contract_logs
UNION ALL SELECT 'discovered_contracts', 'table', count(*), NULL FROM discovered_contracts
UNION ALL SELECT 'ingest_health', 'view', 1, NULL
UNION ALL SELECT 'contract_types', 'view', count(*), NULL FROM discovered_contracts
UNION ALL SELECT 'token_current_paused', 'view', count(*), NULL FROM latest_pauses WHERE app = 'token'
UNION ALL SELECT 'nft_current_paused', 'view', count(*), NULL
          FROM latest_pauses SEMI JOIN collections USING (contract_id) WHERE app = 'nft'
