FROM proposals
