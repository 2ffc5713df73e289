"""SparkSession setup and default configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # Split skewed join partitions even if this introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM doesn't JIT-compile methods over 8000 bytes, and cleaning a wide table generates such
    # methods. With this limit Spark falls back to smaller ones, making staging more than twice as fast.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run executes hundreds of queries over the same columns. These three settings reduce JVM calls
    # while building plans, and keep generated code cached so that it is compiled only once.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def apply_job_settings(spark: SparkSession) -> None:
    """Apply ``JOB_SETTINGS`` to a running session without overriding explicitly set values."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("ledgerstar").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_job_settings(spark)
    return spark
