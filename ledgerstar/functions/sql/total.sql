-- The exact sum of amounts; 0 if there are none.
CAST(coalesce(sum($text), 0) AS DECIMAL(30, 6))
