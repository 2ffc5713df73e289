"""Column expressions for parsing ERP text: missing values, numbers, dates and monetary amounts."""
