SELECT pool_contract, span, sum(total) AS total_fees, sum(protocol) AS protocol_fees, sum(lp) AS lp_fees
FROM fee_shares GROUP BY ALL
