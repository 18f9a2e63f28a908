FROM escrow_feed
