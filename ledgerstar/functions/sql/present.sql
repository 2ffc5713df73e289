-- The text, or null if it is blank or a null marker.
CASE WHEN regexp_matches($text, '[^\t-\r\x{85}\p{Z}]') AND $text NOT IN ('NA', 'NULL', 'None', 'n/a', 'nan')
    THEN $text END
