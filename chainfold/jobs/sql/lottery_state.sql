FROM lotteries
