FROM pool_shares
