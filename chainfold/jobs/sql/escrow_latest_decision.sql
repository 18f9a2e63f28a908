FROM escrow_decisions
