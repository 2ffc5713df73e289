"""Apply quality rules to individual documents, and block hosts with high failure rates."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    nullif,
    regexp_replace,
    size,
    trim,
    try_parse_url,
    var_samp,
    when,
)

from ledgerstar.llm.batches import Columns, map_texts
from ledgerstar.llm.frames import doc_id, text_or_empty
from ledgerstar.llm.text_statistics import compute_text_statistics
from ledgerstar.operators.joins import lookup
from ledgerstar.sources.scratch import materialized

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)

# SQL predicates over COUNT_COLUMNS. A document that matches any of them is dropped.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repeats_words": "100 * n_repeat_words > 50 * n_words",
}

# Signals too weak to drop a document. Like the base rules, they count towards its host's failure rate.
HOST_RULES = {
    "repeats_lines": "100 * n_dup_lines > 50 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}

MAX_FAILURE_RATE = 0.6

# Minimum and maximum prior strength, in documents. The cap lets a large host's own data outweigh the prior.
PRIOR_STRENGTHS = (2.0, 10_000.0)


def extract_host(source: Column) -> Column:
    """Return a URL's lowercase host without ``www.``. A non-URL source is used as the host; blanks become null."""
    domain = coalesce(try_parse_url(trim(source), lit("HOST")), trim(source))
    return nullif(regexp_replace(lower(domain), r"^www\.", ""), lit(""))


def find_rule_failures(
    docs: DataFrame, rules: Mapping[str, str], source_col: str = "source"
) -> DataFrame:
    """Return each document's ``doc_id``, ``host``, ``COUNT_COLUMNS`` and the names of its ``failed_rules``."""

    def compute_counts(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "host": batch["host"],
            **compute_text_statistics(batch["text"]),
        }

    texts = docs.select(
        doc_id(),
        extract_host(col(source_col).cast("string")).alias("host"),
        text_or_empty().alias("text"),
    )
    counts = map_texts(
        texts,
        compute_counts,
        "doc_id bigint, host string, "
        + ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
    )
    failed_rules = (
        when(expr(condition), lit(name)) for name, condition in rules.items()
    )
    return counts.withColumn("failed_rules", array_compact(array(*failed_rules)))


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the hosts' true failure rates by the method of moments, and return ``(alpha, beta)``.

    ``hosts`` must have ``host_documents`` and ``host_failures``. The sampling variance of small hosts
    is subtracted, so hosts that differ only by sampling noise yield a strong prior.
    """
    rate = expr("host_failures / host_documents")
    inverse_count = expr("1 / host_documents")
    mean, variance, sampling_noise = hosts.agg(
        avg(rate), var_samp(rate), avg(inverse_count)
    ).first()
    if not variance or sampling_noise == 1:
        return 1.0, 1.0
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    min_strength, max_strength = PRIOR_STRENGTHS
    strength = (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(
    failures: DataFrame, max_failure_rate: float = MAX_FAILURE_RATE
) -> DataFrame:
    """Aggregate ``find_rule_failures`` by ``host`` into counts, a smoothed ``host_failure_rate`` and ``host_blocked``."""
    hosts = materialized(
        failures.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            count("*").alias("host_documents"),
            count_if(size("failed_rules") > 0).alias("host_failures"),
        )
    )
    alpha, beta = fit_beta_prior(hosts)
    rate = (col("host_failures") + alpha) / (col("host_documents") + alpha + beta)
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > max_failure_rate}
    )


def apply_quality_rules(
    docs: DataFrame,
    source_col: str = "source",
    base_rules: Mapping[str, str] = BASE_RULES,
    host_rules: Mapping[str, str] = HOST_RULES,
    max_failure_rate: float = MAX_FAILURE_RATE,
) -> DataFrame:
    """Return each document's ``find_rule_failures`` and ``evaluate_hosts`` columns, plus ``base_failed`` and ``kept``.

    A document is kept unless it fails a base rule or its host is blocked. A host is blocked if its
    failure rate, shrunk towards the mean across hosts, is strictly greater than ``max_failure_rate``.

    A null or empty text has no words and fails ``too_short``. A document without a source has null host
    columns and is filtered on the base rules only. Duplicate rows each count towards their host. Only
    counts are shuffled, after map-side aggregation by host.
    """
    failures = materialized(
        find_rule_failures(docs, {**base_rules, **host_rules}, source_col)
    )
    base_failed = arrays_overlap(
        "failed_rules", lit(list(base_rules)).cast("array<string>")
    )
    return (
        lookup(failures, evaluate_hosts(failures, max_failure_rate), ["host"])
        .withColumn("base_failed", base_failed)
        .withColumn("kept", expr("NOT base_failed AND host_blocked IS NOT TRUE"))
    )
