FROM escrows
