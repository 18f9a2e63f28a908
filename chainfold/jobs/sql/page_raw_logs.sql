WITH swaps AS (
    SELECT row_number() OVER (ORDER BY block_height DESC, id DESC)::INTEGER AS row_no, * EXCLUDE (log_hash)
    FROM contract_logs WHERE log ^@ 'swap|'
)
SELECT 'first_page' AS request, * FROM swaps WHERE row_no <= 100
UNION ALL
SELECT 'next_page', * REPLACE (row_no - 100 AS row_no) FROM swaps WHERE row_no BETWEEN 101 AND 150
UNION ALL
SELECT 'by_id', 1, * EXCLUDE (log_hash) FROM contract_logs WHERE id = (SELECT max(id) FROM contract_logs)
