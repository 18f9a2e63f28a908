FROM nft_holdings
