FROM token_inits
