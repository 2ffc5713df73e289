"""Structured Streaming jobs that ingest extracts incrementally.

Each job processes the files that arrived since its last run in micro-batches, then stops. Rerun it
with the same ``lake_dir`` to resume, including after a crash.

Extracts may be duplicated or arrive weeks late, and no row may be lost, so there is no watermark and
state never expires. State is kept in lake tables rather than Spark's state store. The tables are
partitioned so that a batch reads only the affected weeks or ID ranges, and joined in batch queries
so that Spark can split skewed keys. Every batch is idempotent.
"""
