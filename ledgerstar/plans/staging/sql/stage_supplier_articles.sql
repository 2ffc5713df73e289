SELECT * EXCLUDE (reason) FROM screened_catalogue WHERE reason IS NULL
