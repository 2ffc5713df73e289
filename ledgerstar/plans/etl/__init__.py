"""End-to-end ETL pipeline from source tables to the warehouse, with resumable steps."""
