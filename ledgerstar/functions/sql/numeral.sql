-- The trimmed text if it is written like a number, else empty text.
regexp_extract(trimmed($text), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
