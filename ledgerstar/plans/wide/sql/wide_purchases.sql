SELECT * EXCLUDE (place) FROM ordered_purchases
