"""Jobs that run each corpus operator on a full table in a corpus directory and return a compact result per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from ledgerstar.llm.decontamination import find_contamination
from ledgerstar.llm.frames import read_table
from ledgerstar.llm.language import fit_language_model, identify_languages
from ledgerstar.llm.licences import find_licences, fit_licence_model
from ledgerstar.llm.near_duplicates import find_near_duplicates
from ledgerstar.llm.packing import pack_pieces
from ledgerstar.llm.quality_classifier import (
    fit_quality_model,
    extract_quality_features,
)
from ledgerstar.llm.quality_rules import apply_quality_rules
from ledgerstar.llm.secret_scan import BASE_RULES, find_secrets
from ledgerstar.llm.tokens import tokenize_pieces, tokenizer_path
from ledgerstar.llm.warc import read_records, write_archives
from ledgerstar.sources.scratch import materialized, new_scratch_path

QUALITY_SCORE_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership using a deterministic hash of ``doc_id``. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def is_language_holdout() -> Column:
    return _in_fold(1, 3).alias("held_out")


def is_quality_holdout() -> Column:
    return _in_fold(0, 5).alias("held_out")


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the secrets in each document by kind, and list their spans as ``kind:start:end``."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_secrets(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licence families declared in each document, and count findings not confirmed by a licence notice."""
    docs = read_table(spark, sf_dir, "documents")
    licence_findings = F.filter(
        "findings",
        lambda finding: finding["confirmed"] & (finding["family"] == col("licence")),
    )
    return find_licences(docs, fit_licence_model(docs)).select(
        "doc_id",
        "licence",
        array_join("licences", ",").alias("licences"),
        array_max(licence_findings["probability"]).alias("probability"),
        array_max(licence_findings["similarity"]).alias("similarity"),
        size(F.filter("findings", lambda finding: ~finding["confirmed"]))
        .cast("bigint")
        .alias("n_unconfirmed"),
    )


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as WARC files to shared scratch storage, read them back and return each record's metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    records = read_records(
        archive_dir, write_archives(read_table(spark, sf_dir, "pages"), archive_dir)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum in place of its token ids."""
    pieces = tokenize_pieces(docs, tokenizer_path(TOKENIZER_FILE))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")).pieces


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize all documents and pack their pieces into as few training sequences as possible."""
    return build_packing_plan(read_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the labels of the 20% holdout set."""
    features = materialized(
        extract_quality_features(read_table(spark, sf_dir, "documents"))
    )
    model = fit_quality_model(
        features, read_table(spark, sf_dir, "labels").filter(~is_quality_holdout())
    )
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    return model.score(features).select(
        "doc_id", is_quality_holdout(), "score", predicted, "log_odds"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label every document with the smallest id in its near-duplicate cluster."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and the benchmark items they match."""
    overlap = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, with one third of the documents held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_language_holdout()))
    )
    return predictions.select(
        "doc_id", is_language_holdout(), "lang_pred", "score", "rejected"
    )


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate every document against the quality rules and its host's failure rate."""
    return apply_quality_rules(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
    )
