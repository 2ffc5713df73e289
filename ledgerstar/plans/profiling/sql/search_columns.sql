SELECT * FROM lake_columns WHERE column_name ILIKE '%ref%'
