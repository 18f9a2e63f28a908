-- Per marketplace table and id: the sum of the amounts, and the columns of the latest event.
SELECT event_table[8:] AS kind,
       coalesce(i['listing_id'], i['offer_id'], i['auction_id'], i['bundle_id'], i['swap_id'], i['rental_id']) AS id,
       sum(coalesce(n['amount'], try_cast(trim(s['amount'], (FROM blanks)) AS DECIMAL(38, 6)))) AS taken,
       last(s ORDER BY recency) AS last_s, last(i ORDER BY recency) AS last_i
FROM typed WHERE event_table ^@ 'market_' GROUP BY ALL
