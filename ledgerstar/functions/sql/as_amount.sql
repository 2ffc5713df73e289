try_cast(numeral($text) AS DECIMAL(20, 6))
