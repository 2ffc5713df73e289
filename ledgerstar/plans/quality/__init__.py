"""Data quality checks that report violations, and reconciliations that trace discrepancies in amounts."""
