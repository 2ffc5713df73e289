SELECT * FROM staging_verdicts WHERE reason IS NOT NULL
