-- Each swap, fee and bridge deposit with the amount that it adds to a total.
SELECT event_table, contract_id, block_height, ts,
       coalesce(n['amount_in'], n['amount'], n['total_fee'],
                coalesce(n['lp_fee'], 0) + coalesce(n['node_share'], 0)
                    + coalesce(n['network_credit'], 0)) AS amount
FROM typed WHERE event_table IN ('pool_swap', 'pool_fee', 'bridge_deposit')
