SELECT * EXCLUDE (reason) FROM screened_families WHERE reason IS NULL
