SELECT (SELECT count(*) FROM stored_deposits) AS total_deposits,
       (SELECT coalesce(sum(amount), 0) FROM stored_deposits) AS total_deposited,
       (SELECT count(*) FROM typed WHERE event_table = 'bridge_unmap') AS total_unmaps,
       coalesce(sum(n['protocol_fee']), 0) AS total_protocol_fees,
       coalesce(sum(n['chain_fee']), 0) AS total_chain_fees
FROM typed WHERE event_table = 'bridge_fee'
