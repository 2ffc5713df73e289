-- The text without Unicode white space at either end.
regexp_replace($text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
