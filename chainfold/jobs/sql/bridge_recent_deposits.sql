SELECT row_number() OVER (ORDER BY indexer_block_height DESC, indexer_id DESC)::INTEGER AS place,
       recipient, sender, amount, indexer_tx_hash AS tx_hash, indexer_block_height AS block_height,
       indexer_ts AS ts
FROM stored_deposits QUALIFY place <= 50
