"""Jobs for tables still stored as directories of CSV files, with schema drift between files."""
