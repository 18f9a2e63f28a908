WITH RECURSIVE ends AS (
    SELECT DISTINCT contract_id, unnest([s['from_addr'], s['to_addr']]) AS account,
           unnest([s['to_addr'], s['from_addr']]) AS partner
    FROM typed WHERE event_table = 'token_transfer'
), reach AS (
    SELECT contract_id, account, account AS origin FROM ends WHERE account <> ''
    UNION
    SELECT contract_id, partner, origin FROM reach JOIN ends USING (contract_id, account)
    WHERE partner > origin
)
SELECT *, count(*) OVER (PARTITION BY contract_id, cluster) AS cluster_size
FROM (SELECT contract_id, account, min(origin) AS cluster FROM reach GROUP BY ALL)
