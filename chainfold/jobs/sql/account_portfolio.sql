SELECT account, count(*) FILTER (kind = 'token') AS tokens_held, count(*) FILTER (kind = 'nft') AS nfts_held,
       coalesce(sum(balance) FILTER (kind = 'nft'), 0) AS nft_copies,
       count(*) FILTER (kind = 'pool') AS pools_held, count(*) FILTER (kind = 'stake') AS stakes_held
FROM (
    SELECT 'token' AS kind, account, balance FROM token_holdings
    UNION ALL SELECT 'nft', account, balance FROM nft_holdings
    UNION ALL SELECT 'pool', provider, lp_balance FROM pool_shares
    UNION ALL SELECT 'stake', account, stake_amount FROM stakes
)
WHERE account <> '' AND balance > 0 GROUP BY ALL
