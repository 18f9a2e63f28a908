FROM nft_moves
