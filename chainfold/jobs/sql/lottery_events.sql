SELECT * REPLACE (
    if(event_type = 'created', asset, NULL) AS asset, if(event_type = 'created', winners, NULL) AS winners,
    if(event_type = 'donation', NULL, amount) AS amount, if(event_type = 'executed', NULL, tickets) AS tickets)
FROM lottery_rows
