SELECT c.log_id, x.log_id AS closed_log_id, c.escrow_id, c.payer, c.payee, c.arbitrator, c.amount, c.asset,
       c.block_height AS created_block, d.decision, d.role AS last_decision_by_role,
       d.address AS last_decision_address, d.block_height AS last_decision_block,
       x.log_id IS NOT NULL AS closed, x.outcome, x.block_height AS closed_block
FROM escrow_feed c
LEFT JOIN escrow_feed x ON x.event_type = 'closed' AND x.escrow_id = c.escrow_id
LEFT JOIN escrow_decisions d ON d.escrow_id = c.escrow_id
WHERE c.event_type = 'created'
