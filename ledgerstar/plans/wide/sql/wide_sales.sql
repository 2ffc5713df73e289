SELECT * EXCLUDE (place) FROM ordered_sales
