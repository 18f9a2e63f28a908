SELECT DISTINCT ON (escrow_id) escrow_id, decision, role, address, block_height
FROM escrow_feed WHERE event_type = 'decision' ORDER BY block_height DESC, log_id DESC
