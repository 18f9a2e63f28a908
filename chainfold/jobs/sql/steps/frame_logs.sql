-- The logs of tracked contracts in the pushed frames; log_id is the frame's number.
SELECT log_id, contract_id, block_height, tx_hash, log, ts
FROM (
    SELECT frame_no AS log_id, e ->> 'contractAddress' AS contract_id,
           try_cast(e ->> 'blockHeight' AS BIGINT) AS block_height,
           coalesce(e ->> 'txHash', '') AS tx_hash, coalesce(e ->> 'log', '') AS log,
           try_strptime((e ->> 'timestamp')[:19], '%Y-%m-%dT%H:%M:%S') AT TIME ZONE 'UTC' AS ts
    FROM (SELECT frame_no, try_cast(frame AS JSON) AS f, f -> '$.payload.data.logs' AS e FROM pushed_frames)
    WHERE (f ->> 'type') = 'data' AND json_type(e, 'blockHeight') IN ('BIGINT', 'UBIGINT')
      AND coalesce(json_type(e, 'txHash'), 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(json_type(e, 'log'), 'NULL') IN ('NULL', 'VARCHAR')
      AND regexp_full_match(e ->> 'timestamp', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ?')
)
JOIN start_heights USING (contract_id)
WHERE block_height >= start_height AND ts IS NOT NULL
