-- Per project or proposal, the latest patch of each field as text, as amount and as flag.
SELECT target, id, map_from_entries(list((field, value))) AS s,
       map_from_entries(list((field, try_cast(bare AS DECIMAL(38, 6))))) AS n,
       map_from_entries(list((field, CASE WHEN lower(bare) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
                                          WHEN lower(bare) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END))) AS b
FROM (
    SELECT if(i['proposal_id'] <> 0, 'proposal', 'project') AS target, i[target || '_id'] AS id,
           s['field'] AS field, s['new_value'] AS value, trim(s['new_value'], (FROM blanks)) AS bare
    FROM typed WHERE event_table = 'dao_proposal_meta' AND field IS NOT NULL
    QUALIFY recency = max(recency) OVER (PARTITION BY target, id, field)
)
GROUP BY ALL
