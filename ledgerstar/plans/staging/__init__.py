"""Clean raw tables into the staging zone and quarantine the dropped rows."""
