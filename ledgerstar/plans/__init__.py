"""Batch jobs, organized into one package per subject area.

Each job is a function of ``(spark, source_dir)`` that returns a DataFrame. Jobs that write output
also take ``lake_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``sql``
directories contain reference queries that the tests compare the results against.
"""
