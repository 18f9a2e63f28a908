FROM all_nft_moves SEMI JOIN collections USING (contract_id)
