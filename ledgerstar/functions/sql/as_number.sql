CASE WHEN isfinite(try_cast(numeral($text) AS DOUBLE)) THEN try_cast(numeral($text) AS DOUBLE) END
