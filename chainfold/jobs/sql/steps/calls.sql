WITH sent AS (
    SELECT DISTINCT id AS tx_id, first_seen, required_auths[1] AS signer,
           ops[1].data.action AS raw_action, try_cast(ops[1].data.payload AS JSON) AS sent
    FROM transaction_pool
), unpacked AS (
    SELECT *, coalesce(json_type(sent, '$.Data') = 'VARCHAR' AND (sent ->> '$.Data') <> '', false) AS packed,
           try_cast(try(decode(from_base64(sent ->> '$.Data'))) AS JSON) AS content
    FROM sent
), unwrapped AS (
    SELECT *,
           CASE WHEN NOT packed THEN 'plain'
                WHEN json_type(content) = 'VARCHAR' THEN 'base64_twice' ELSE 'base64' END AS encoding,
           CASE encoding WHEN 'plain' THEN sent WHEN 'base64' THEN content
                ELSE try_cast(content ->> '$' AS JSON) END AS p
    FROM unpacked
)
SELECT tx_id, first_seen, signer, raw_action, encoding, p,
       CASE WHEN raw_action = 'execute' AND json_type(p, '$.type') = 'VARCHAR' AND (p ->> '$.type') <> ''
            THEN p ->> '$.type' ELSE coalesce(nullif(raw_action, ''), 'unknown') END AS action
FROM unwrapped WHERE json_type(p) = 'OBJECT'
