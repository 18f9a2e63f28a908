FROM lotteries WHERE is_executed
