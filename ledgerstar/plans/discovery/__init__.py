"""Infer join relationships between the ERP's undocumented tables by profiling their data."""
