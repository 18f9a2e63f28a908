SELECT account, coalesce(sum(amount), 0) AS balance
FROM (
    SELECT recipient AS account, amount FROM stored_deposits
    UNION ALL SELECT s['to_addr'], n['amount'] FROM typed WHERE event_table = 'bridge_transfer'
    UNION ALL SELECT s['from_addr'], -n['amount'] FROM typed WHERE event_table = 'bridge_transfer'
    UNION ALL SELECT s['from_addr'], -n['deducted'] FROM typed WHERE event_table = 'bridge_unmap'
)
WHERE account <> (FROM issuer) GROUP BY ALL
