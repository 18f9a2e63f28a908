WITH places(event_table, target, paths) AS (VALUES
    ('pool_swap', 'asset_a', ['p.asset_in']), ('pool_swap', 'asset_b', ['p.asset_out']),
    ('pool_swap', 'amount_a', ['p.amount_in']), ('pool_swap', 'amount_b', ['r.amount_out']),
    ('pool_swap', 'account', ['p.recipient', 'p.to']),
    ('pool_add', 'amount_a', ['p.metadata.amount0', 'p.amount0']),
    ('pool_add', 'amount_b', ['p.metadata.amount1', 'p.amount1']),
    ('pool_add', 'extra', ['r.lp_minted']), ('pool_add', 'account', ['p.recipient', 'signer']),
    ('pool_remove', 'amount_a', ['r.amount0']), ('pool_remove', 'amount_b', ['r.amount1']),
    ('pool_remove', 'extra', ['p.metadata.lp_amount', 'p.lp_amount']),
    ('pool_remove', 'account', ['p.recipient', 'signer']),
    ('pool_init', 'asset_a', ['p.asset0']), ('pool_init', 'asset_b', ['p.asset1']),
    ('pool_init', 'extra', ['p.fee_bps']),
    ('router_register', 'asset_a', ['p.asset0']), ('router_register', 'asset_b', ['p.asset1']),
    ('router_register', 'account', ['p.dex_contract_id'])
), texts AS (
    SELECT *, json_object('p', p, 'r', r, 'signer', signer) AS sources,
           [json_extract(sources, '$.' || path) FOR path IN paths] AS found,
           coalesce([v FOR v IN found IF v::VARCHAR NOT IN ('null', '""', '0')][1] ->> '$', '') AS text
    FROM legacy_calls JOIN places USING (event_table)
), numbers AS (
    SELECT *, coalesce(try_cast(regexp_extract(trim(text, (FROM blanks)), '^[+-]?\d+') AS DECIMAL(38, 6)), 0) AS number
    FROM texts
)
SELECT output_id, input_pos, contract_id, tx_id, block_height,
       coalesce(first_seen, to_timestamp(0)) AS ts, event_table,
       max(lower(text)) FILTER (target = 'asset_a') AS asset_a,
       max(lower(text)) FILTER (target = 'asset_b') AS asset_b,
       max(number) FILTER (target = 'amount_a') AS amount_a,
       max(number) FILTER (target = 'amount_b') AS amount_b,
       max(number) FILTER (target = 'extra') AS extra,
       max(text) FILTER (target = 'account') AS account
FROM numbers GROUP BY ALL
