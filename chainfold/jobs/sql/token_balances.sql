FROM token_holdings
