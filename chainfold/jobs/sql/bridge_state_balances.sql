FROM examined_accounts
