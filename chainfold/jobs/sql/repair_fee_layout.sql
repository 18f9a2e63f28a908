WITH tokens AS (
    SELECT DISTINCT sha256(block_height || ':' || tx_hash || ':' || log) AS event_hash,
           unnest(range(1, 9)) AS place, split_part(unnest(string_split(log, '|')), '=', 2) AS piece
    FROM contract_logs WHERE log LIKE 'fee|%' AND len(string_split(log, '|')) = 8
), fresh AS (
    SELECT event_hash, max(piece) FILTER (place = 2) AS text,
           list(try_cast(bare AS DECIMAL(38, 6)) ORDER BY place) AS numbers,
           bool_and(place < 3 OR bare = '' OR try_cast(bare AS DECIMAL(38, 6)) IS NOT NULL
                    AND regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS ok
    FROM (SELECT *, trim(piece, (FROM blanks)) AS bare FROM tokens)
    GROUP BY event_hash
)
SELECT indexer_id, if(ok, text, asset) AS asset, total_fee, protocol_fee,
       if(ok, numbers[3], lp_fee) AS lp_fee, if(ok, numbers[4], node_share) AS node_share,
       if(ok, numbers[5], network_credit) AS network_credit,
       if(ok, numbers[6], node_bucket) AS node_bucket,
       if(ok, numbers[7], multiplier_bps) AS multiplier_bps, if(ok, numbers[8], s_bps) AS s_bps,
       CASE WHEN ok THEN 'repaired' WHEN NOT ok THEN 'unreadable' ELSE 'untouched' END AS status
FROM stored_fees LEFT JOIN fresh ON event_hash = indexer_log_hash AND asset IS NULL
