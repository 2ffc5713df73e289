CASE WHEN try_cast(numeral($text) AS DECIMAL(38, 18)) = try_cast(numeral($text) AS DECIMAL(20, 0))
    THEN try_cast(try_cast(numeral($text) AS DECIMAL(20, 0)) AS BIGINT) END
