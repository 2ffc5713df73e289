SELECT * EXCLUDE (reason) FROM screened_articles WHERE reason IS NULL
