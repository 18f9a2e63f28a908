SELECT pool_contract, asset, span, sum(total) AS total_fees, sum(protocol) AS protocol_fees,
       sum(lp) AS lp_fees, sum(node) AS node_fees, sum(network) AS network_fees
FROM fee_shares WHERE asset IS NOT NULL GROUP BY ALL
