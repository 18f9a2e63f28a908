FROM purchases
