FROM pool_reserves
