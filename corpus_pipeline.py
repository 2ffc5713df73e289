"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
but the last preserve the input schema. Edge cases: null or empty texts are dropped by the language
filter; duplicate rows are reduced to one; a null id, language or source never causes a row to be
dropped; and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.llm.decontamination import drop_contaminated
from ledgerstar.llm.frames import read_table
from ledgerstar.llm.language import drop_unidentified, fit_language_model
from ledgerstar.llm.near_duplicates import drop_near_duplicates
from ledgerstar.llm.queries import is_language_holdout, build_packing_plan
from ledgerstar.llm.secret_scan import redact_secrets
from ledgerstar.session import build_session
from ledgerstar.sources.scratch import materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents it cannot identify."""
    return drop_unidentified(
        docs, fit_language_model(docs.filter(~is_language_holdout()))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder. No documents are dropped."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return build_packing_plan(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the placed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
