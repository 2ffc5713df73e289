-- Staged purchase headers of the base export and of all extracts.
SELECT *, trimmed(do_piece) AS bon_de_commande
FROM screened_headers
WHERE regexp_matches(int_catcompta, '^(?i:achat)[Ss]($|[^\p{L}\p{Nd}_])')
