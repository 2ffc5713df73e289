"""Extract full, unmodified copies of the source tables into the raw zone."""
