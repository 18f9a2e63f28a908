WITH known AS (
    SELECT low, high, source, try_strptime(text[:19], '%Y-%m-%dT%H:%M:%S') AT TIME ZONE 'UTC' AS ts
    FROM (
        SELECT block.block_number AS low, low AS high, block.timestamp AS text, 'block' AS source
        FROM chain_blocks
        UNION ALL
        SELECT start_block, end_block, ts, 'range' FROM block_ranges
    )
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ?')
)
SELECT l.*, coalesce(k.ts, TIMESTAMPTZ '2026-05-08 00:00:00+00') AS ts,
       coalesce(k.source, 'clock') AS time_source
FROM output_logs l
LEFT JOIN (FROM known WHERE ts IS NOT NULL) k ON l.block_height BETWEEN k.low AND k.high
QUALIFY row_number() OVER (PARTITION BY l.log_id ORDER BY k.source, k.ts) = 1
