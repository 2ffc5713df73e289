"""Data profiling for the lake: table sizes, column completeness and cardinality."""
