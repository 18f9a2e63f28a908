WITH judged AS (
    SELECT contract_id, action, event_table,
           CASE WHEN event_table IS NULL THEN 'skipped'
                WHEN visit > 1 OR EXISTS (
                    FROM typed e
                    WHERE e.event_table = c.event_table AND e.contract_id = c.contract_id
                      AND e.tx_hash = c.tx_id
                ) THEN 'duplicate'
                ELSE 'inserted' END AS outcome
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_table, contract_id, tx_id ORDER BY block_height, output_id, input_pos) AS visit
        FROM legacy_calls
    ) c
)
SELECT contract_id, action, outcome, count(*) AS calls,
       contract_id IN (
           SELECT contract_id FROM judged WHERE outcome = 'inserted' AND event_table ^@ 'pool_'
           EXCEPT SELECT contract_id FROM registry
       ) AS newly_registered
FROM judged GROUP BY contract_id, action, outcome
