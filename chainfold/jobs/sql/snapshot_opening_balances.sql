WITH gaps AS (
    SELECT account, 'snapshot-' || account AS indexer_tx_hash,
           balance - (
               SELECT coalesce(sum(amount), 0) FROM stored_deposits
               WHERE recipient = account AND NOT regexp_matches(indexer_tx_hash, '^(snapshot|backfill)-')
           ) AS gap
    FROM examined_accounts
)
SELECT indexer_tx_hash AS tx_hash, indexer_block_height AS block_height, recipient, sender,
       coalesce(gap, amount) AS amount, if(gap IS NULL, 'kept', 'updated') AS change
FROM stored_deposits LEFT JOIN gaps USING (indexer_tx_hash)
WHERE NOT indexer_tx_hash ^@ 'backfill-' AND (gap IS NULL OR gap > 0)
UNION ALL
SELECT indexer_tx_hash, 0, account, 'snapshot', gap, 'inserted'
FROM gaps ANTI JOIN stored_deposits USING (indexer_tx_hash) WHERE gap > 0
