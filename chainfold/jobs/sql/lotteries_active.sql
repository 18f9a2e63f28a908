FROM lotteries WHERE is_active
