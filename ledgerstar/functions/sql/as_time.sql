CASE WHEN regexp_full_match(trimmed($text), '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
    AND NOT contains($text, '0000')
    THEN try_strptime(trimmed($text), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y']) END
