"""Predict the order-to-delivery lead time of sales lines in days, for quoting delivery dates."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, year

from ledgerstar.functions.conversions import as_number, as_time
from ledgerstar.functions.documents import lead_time_days
from ledgerstar.parallel import run_concurrently
from ledgerstar.plans.models.registry import save_model
from ledgerstar.sources.erp import ErpSource
from ledgerstar.sources.lake import Lake
from ledgerstar.sources.scratch import checkpoint_eagerly

log = logging.getLogger(__name__)

MODEL = "lead_time"
MAX_LEAD_DAYS = 365

# Number of hash buckets for families and months. No category is dropped, and collisions are rare.
NUM_HASH_FEATURES = 1 << 15


def _with_features(orders_df: DataFrame) -> DataFrame:
    """Add features using only data available at order time: article family, order month and quantity."""
    return orders_df.selectExpr(
        "*",
        "array(concat_ws(':', 'family', code_famille), concat_ws(':', 'month', month(ordered))) AS categories",
        "log1p(abs(coalesce(quantity, 1))) AS log_quantity",
    )


def fit_lead_time_model(train_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression of ``actual_days`` on hashed categories and log quantity."""
    stages = [
        HashingTF(
            inputCol="categories", outputCol="flags", numFeatures=NUM_HASH_FEATURES
        ),
        VectorAssembler(inputCols=["flags", "log_quantity"], outputCol="features"),
        LinearRegression(labelCol="actual_days", regParam=0.01, maxIter=20, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(_with_features(train_df))


def score_orders(model: PipelineModel, orders_df: DataFrame) -> DataFrame:
    """Add ``predicted_days`` to lines with ``code_famille``, ``ordered`` and ``quantity``; any may be null."""
    scored_df = model.transform(_with_features(orders_df))
    return scored_df.selectExpr(
        *orders_df.columns,
        f"least(greatest(prediction, 0D), {MAX_LEAD_DAYS}D) AS predicted_days",
    )


def predict_lead_time(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    first_test_year: int = 2024,
) -> DataFrame:
    """Train on orders before ``first_test_year``, save the model, and predict lead times from that year onwards."""
    erp = ErpSource(spark, source_dir)
    lake = Lake(spark, lake_dir)
    lines_df = erp.sales_lines(
        "ar_ref",
        ordered=as_time("dl_datebc"),
        delivered=as_time("dl_datebl"),
        quantity=coalesce(as_number("dl_qtebc"), as_number("dl_qte")),
    )
    lead_times_df = lines_df.withColumn(
        "actual_days", lead_time_days("ordered", "delivered")
    ).drop("delivered")
    orders_df = checkpoint_eagerly(
        erp.with_family(
            lead_times_df.filter(col("actual_days").between(0, MAX_LEAD_DAYS))
        )
    )
    is_train = year("ordered") < first_test_year
    train_df = orders_df.filter(is_train)
    test_df = orders_df.filter(~is_train)
    (baseline_days,) = train_df.select(avg("actual_days")).first()
    if baseline_days is None:
        log.warning("no delivered line was ordered before %d", first_test_year)
        return test_df.selectExpr(
            "dl_no", "actual_days", "double(NULL) AS predicted_days"
        )

    model = fit_lead_time_model(train_df)
    scored_df = score_orders(model, test_df).select(
        "dl_no", "actual_days", "predicted_days"
    )
    predictions_df, _ = run_concurrently(
        spark,
        lambda: lake.marts.write(MODEL, scored_df),
        lambda: save_model(lake, MODEL, model),
    )
    metrics_df = predictions_df.select(
        *(
            avg(F.abs(col("actual_days") - days))
            for days in (col("predicted_days"), baseline_days)
        )
    )
    log.info(
        "lead times: mean absolute error %s days, against %s for always the training mean",
        *metrics_df.first(),
    )
    return predictions_df
