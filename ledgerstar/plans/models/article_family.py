"""Predict the family of unlabelled articles from their description and price."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_max,
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    lit,
    log2,
    lower,
    regexp_extract_all,
)

from ledgerstar.functions.conversions import as_number
from ledgerstar.layouts import FAMILIES
from ledgerstar.operators.joins import lookup
from ledgerstar.parallel import run_concurrently
from ledgerstar.plans.models.registry import save_model
from ledgerstar.sources.erp import ErpSource
from ledgerstar.sources.lake import Lake
from ledgerstar.sources.scratch import checkpoint_eagerly

log = logging.getLogger(__name__)

MODEL = "article_family"

# Hold out every fifth labelled article for evaluation.
TEST_SPLIT_MODULUS = 5

# Feature hashing keeps the model size fixed without dropping any words from the vocabulary.
NUM_HASH_FEATURES = 1 << 15


def with_split(articles_df: DataFrame, families_df: DataFrame) -> DataFrame:
    """Add ``known_family`` (the family code, if it exists) and ``split`` (train, test or unlabelled)."""
    family_codes_df = families_df.selectExpr(
        "fa_codefamille", "fa_codefamille AS known_family"
    ).distinct()
    split_expr = f"""CASE
        WHEN known_family IS NULL THEN 'unlabelled'
        WHEN row_no % {TEST_SPLIT_MODULUS} = 0 THEN 'test'
        ELSE 'train'
    END"""
    return lookup(articles_df, family_codes_df, ["fa_codefamille"]).withColumn(
        "split", expr(split_expr)
    )


def _with_terms(articles_df: DataFrame) -> DataFrame:
    """Add ``terms``: the description tokens plus a log-scale price bucket token, which is always present."""
    tokens = regexp_extract_all(
        lower(coalesce("ar_design", lit(""))), lit(r"\p{L}{2,}"), 0
    )
    price_bucket = concat_ws(":", lit("price"), floor(log2(as_number("ar_prixach"))))
    return articles_df.withColumn("terms", array_append(tokens, price_bucket))


def fit_family_model(train_df: DataFrame) -> PipelineModel:
    """Fit a Naive Bayes classifier on the terms of articles with a ``known_family``."""
    label_indexer = StringIndexer(
        inputCol="known_family", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            binary=True,
            numFeatures=NUM_HASH_FEATURES,
        ),
        # Smoothing also applies to unused features, so a higher value would dilute the signal for small families.
        NaiveBayes(smoothing=0.01),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_family",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(_with_terms(train_df)))


def score_articles(model: PipelineModel, articles_df: DataFrame) -> DataFrame:
    """Add ``predicted_family`` and its ``confidence`` to articles with ``ar_design`` and ``ar_prixach``."""
    scored_df = model.transform(_with_terms(articles_df))
    confidence = array_max(vector_to_array(col("probability")))
    return scored_df.select(
        *articles_df.columns, "predicted_family", confidence.alias("confidence")
    )


def predict_article_family(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Train a classifier on article descriptions, save the model, and predict a family for every article."""
    erp = ErpSource(spark, source_dir)
    lake = Lake(spark, lake_dir)
    source_df = erp.articles("row_no", "ar_design", "ar_prixach", "fa_codefamille")
    articles_df = checkpoint_eagerly(
        with_split(source_df, erp.staged(FAMILIES, keyed_by="fa_codefamille"))
    )
    output_columns = ["ar_ref", "split", "known_family"]
    train_df = articles_df.filter("split = 'train'")
    if train_df.isEmpty():
        log.warning("no article has a known family to learn from")
        return articles_df.selectExpr(
            *output_columns,
            "string(NULL) AS predicted_family",
            "double(NULL) AS confidence",
        )

    model = fit_family_model(train_df)
    scored_df = score_articles(model, articles_df).select(
        *output_columns, "predicted_family", "confidence"
    )
    predictions_df, _ = run_concurrently(
        spark,
        lambda: lake.marts.write(MODEL, scored_df),
        lambda: save_model(lake, MODEL, model),
    )
    metrics_df = predictions_df.filter("split = 'test'").selectExpr(
        "avg(int(predicted_family = known_family))", "count(*)"
    )
    log.info("article families: accuracy %s on %d test articles", *metrics_df.first())
    return predictions_df
