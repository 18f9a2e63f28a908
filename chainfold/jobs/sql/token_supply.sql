FROM token_supplies
