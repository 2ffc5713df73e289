SELECT * FROM staged_articles WHERE ar_ref IS NOT NULL QUALIFY row_no = min(row_no) OVER (PARTITION BY ar_ref)
