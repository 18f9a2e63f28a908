WITH RECURSIVE moves AS (
    SELECT s['from_addr'] AS sender, s['to_addr'] AS receiver, block_height FROM typed
    WHERE event_table = 'bridge_transfer' AND n['amount'] > 0 AND receiver IS NOT NULL
), routes AS (
    SELECT receiver, block_height, true AS direct FROM moves WHERE sender = (FROM issuer)
    UNION
    SELECT m.receiver, m.block_height, false
    FROM routes r JOIN moves m ON m.sender = r.receiver AND m.block_height >= r.block_height
)
SELECT receiver AS account, min(block_height) AS reached_block, bool_or(direct) AS direct
FROM routes WHERE receiver <> (FROM issuer) GROUP BY ALL
