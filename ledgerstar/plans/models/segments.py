"""Segment customers by recency, frequency and monetary value (RFM)."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, unix_date

from ledgerstar.functions.conversions import as_time
from ledgerstar.functions.money import total
from ledgerstar.sources.erp import ErpSource, compute_line_value
from ledgerstar.sources.scratch import checkpoint_eagerly

log = logging.getLogger(__name__)

RFM_COLUMNS = ("recency_days", "active_days", "revenue")


def compute_rfm_features(lines_df: DataFrame) -> DataFrame:
    """Compute ``RFM_COLUMNS`` per customer. Recency is relative to the latest purchase date across all customers."""
    daily_df = (
        lines_df.dropna(subset=["ct_num", "day"])
        .groupBy("ct_num", "day")
        .agg(F.sum("value").alias("value"))
    )
    customers_df = checkpoint_eagerly(
        daily_df.groupBy("ct_num").agg(
            F.max(unix_date("day")).alias("last_day"),
            count("*").alias("active_days"),
            total("value").alias("revenue"),
        )
    )
    (latest_day,) = customers_df.select(F.max("last_day")).first()
    return customers_df.withColumn(
        "recency_days", lit(latest_day) - col("last_day")
    ).select("ct_num", *RFM_COLUMNS)


def with_segments(rfm_df: DataFrame, segments: int) -> DataFrame:
    """Add a 1-based ``segment`` using k-means. Features are log-transformed so the largest customers don't dominate."""
    if rfm_df.isEmpty():
        return rfm_df.withColumn("segment", lit(1))
    log_features = array(
        *(expr(f"log1p(greatest(double({column}), 0D))") for column in RFM_COLUMNS)
    )
    features_df = rfm_df.withColumn("logs", array_to_vector(log_features))
    scaled_df = (
        StandardScaler(inputCol="logs", outputCol="features", withMean=True)
        .fit(features_df)
        .transform(features_df)
    )
    # The default solver fails when there are fewer distinct points than segments.
    model = KMeans(k=segments, seed=1, maxIter=40, tol=0.01, solver="row").fit(
        scaled_df
    )
    for segment, (size, centroid) in enumerate(
        zip(model.summary.clusterSizes, model.clusterCenters()), 1
    ):
        log.info(
            "segment %d: %d customers, centre %s in standard deviations of %s",
            segment,
            size,
            centroid,
            RFM_COLUMNS,
        )
    return model.transform(scaled_df).selectExpr(
        *rfm_df.columns, "prediction + 1 AS segment"
    )


def segment_customers(
    spark: SparkSession, source_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster customers into segments (five by default) by recency, active days and revenue."""
    lines_df = ErpSource(spark, source_dir).sales_lines(
        "ct_num", day=as_time("do_date").cast("date"), value=compute_line_value()
    )
    return with_segments(compute_rfm_features(lines_df), segments)
