SELECT row_number() OVER (ORDER BY block_height DESC, log_id DESC)::INTEGER AS place, log_id, event_type,
       lottery_id,
       CASE event_type WHEN 'created' THEN creator WHEN 'joined' THEN participant
                       WHEN 'payout' THEN winner WHEN 'donation' THEN recipient END AS actor,
       CASE WHEN event_type = 'joined' THEN tickets
            WHEN event_type IN ('payout', 'undistributed') THEN amount END AS value,
       if(event_type = 'created', asset, NULL) AS asset, ts, tx_hash
FROM lottery_rows QUALIFY place <= 100
