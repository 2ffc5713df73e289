"""Tests for the quality rules and classifier. All low-quality samples are synthetic."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerstar.llm.quality_classifier import (
    N_FEATURES,
    fit_quality_model,
    extract_quality_features,
)
from ledgerstar.llm.quality_rules import apply_quality_rules, fit_beta_prior
from ledgerstar.llm.queries import quality_rule_verdicts, quality_scores
from ledgerstar.llm.text_statistics import compute_text_statistics
from ledgerstar.sources.literals import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents,
    generate_text,
    table,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id bigint, quality int"


def compute_expected_counts(doc_id: int | None, text: str | None) -> tuple:
    word_pattern, text = r"[^\x20\x09-\x0D]+", text or ""
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_text_statistics_match_reference(spark):
    half_repeated = " ".join(map(str, [*range(15), *range(100, 130), *range(15)]))
    texts = [
        "a a a a",
        "a b c\na b c\r\na b c\n \n \nb c",
        "<é|😀> #",
        "c a b",
        half_repeated,
        generate_text(1, 60_000),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    results = apply_quality_rules(
        make_documents(spark, [(*row, None) for row in rows], ", source string")
    ).collect()
    assert to_multiset(
        [row[name] for name in BASE_COLUMNS] for row in results
    ) == to_multiset(compute_expected_counts(*row) for row in rows)
    assert {row.doc_id for row in results if row.kept} == {4, 5}


def test_batch_without_words_has_zero_counts():
    assert all(
        counts.tolist() == [0, 0]
        for counts in compute_text_statistics(pa.array(["", "\n"])).values()
    )


def test_only_hosts_with_enough_evidence_are_blocked(spark, like_a_cluster):
    counts_by_source = {f"host{i}": (i % 5, 20 - i % 5) for i in range(30)}
    counts_by_source |= {
        "https://www.Spam.example/a": (30, 2),
        "spam.example": (30, 2),
        "unlucky": (2, 1),
        None: (9, 1),
    }
    rows = [
        (0, text, source)
        for source, (n_failing, n_passing) in counts_by_source.items()
        for text in ["buy now"] * n_failing + [generate_text(1, 60)] * n_passing
    ]
    passing_rows = (
        apply_quality_rules(make_documents(spark, rows, ", source string"))
        .filter("NOT base_failed")
        .collect()
    )
    assert len(passing_rows) == sum(
        n_passing for _, n_passing in counts_by_source.values()
    )
    assert to_multiset((row.host,) for row in passing_rows if not row.kept) == {
        ("spam.example",): 4
    }


def test_beta_prior_recovers_failure_rate_distribution(spark):
    rng = np.random.default_rng(5)
    doc_counts = rng.integers(1, 60, 4000)
    host_stats = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))).tolist(),
    )
    prior = fit_beta_prior(
        create_literal_df(
            spark, host_stats, "host_documents bigint, host_failures bigint"
        )
    )
    assert prior == pytest.approx((2, 8), rel=0.15)


def test_rules_job_keeps_all_documents_passing_base_rules(spark, small_source):
    expected = [
        compute_expected_counts(doc["doc_id"], doc["text"])
        for doc in table(small_source, "documents")
    ]
    result_df = quality_rule_verdicts(spark, small_source).select(*BASE_COLUMNS, "kept")
    assert to_multiset(result_df) == to_multiset(
        (*counts, not counts[-1]) for counts in expected
    )


def test_log_odds_equal_difference_of_gaussian_log_densities(spark):
    rng = np.random.default_rng(6)
    samples_by_class = [
        rng.normal(0.5, 2, (300, N_FEATURES)),
        rng.normal(0, 1, (700, N_FEATURES)),
    ]
    samples = np.concatenate(samples_by_class)
    features_df = create_literal_df(
        spark, enumerate(samples.tolist()), "doc_id bigint, features array<double>"
    )
    labels = [
        *((doc_id, int(doc_id >= 300)) for doc_id in range(1000)),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (5000, 0),
    ]
    model = fit_quality_model(
        features_df,
        create_literal_df(spark, labels, LABELS_SCHEMA),
        pooling=0,
        shrinkage=0.2,
    )

    def log_density(class_samples: np.ndarray) -> np.ndarray:
        covariance = 0.8 * np.cov(class_samples.T, bias=True) + 0.2 * np.diag(
            samples.var(axis=0) + 1e-4
        )
        centered = samples - class_samples.mean(axis=0)
        squared_distances = (centered @ np.linalg.inv(covariance) * centered).sum(
            axis=1
        )
        return (
            np.log(len(class_samples) + 1)
            - (squared_distances + np.linalg.slogdet(covariance)[1]) / 2
        )

    log_odds = [row.log_odds for row in sorted(model.score(features_df).collect())]
    assert log_odds == pytest.approx(
        log_density(samples_by_class[1]) - log_density(samples_by_class[0])
    )


@pytest.mark.parametrize(
    "marks", [[], [(1, 1)], [(1, 1), (901, 0), (905, 1), (905, 0)]]
)
def test_scores_edge_cases_with_few_or_no_labels(spark, marks):
    features_df = extract_quality_features(
        make_documents(spark, [(1, generate_text(1, 60_000)), *EDGE_CASE_ROWS])
    )
    model = fit_quality_model(
        features_df, create_literal_df(spark, marks, LABELS_SCHEMA)
    )
    scores = [row.score for row in model.score(features_df).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score <= 1 for score in scores
    )
    assert len(marks) > 1 or scores == pytest.approx(
        [(len(marks) + 1) / (len(marks) + 2)] * len(scores)
    )


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, medium_source, tmp_path
):
    labels = {row["doc_id"]: row["quality"] for row in table(medium_source, "labels")}
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out_ids else label)
        for doc_id, label in labels.items()
    ]
    create_literal_df(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_source}/documents.parquet")

    results, flipped_label_results = (
        sorted(quality_scores(spark, source_dir).collect())
        for source_dir in (medium_source, str(tmp_path))
    )
    assert [row.score for row in results] == pytest.approx(
        [row.score for row in flipped_label_results]
    )
    held_out_rows = [row for row in results if row.held_out and row.doc_id in labels]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.95
    )


def test_empty_input(spark):
    docs_df = make_documents(spark, [], ", source string")
    assert apply_quality_rules(docs_df).collect() == []
    features_df = extract_quality_features(docs_df)
    assert (
        fit_quality_model(features_df, create_literal_df(spark, [], LABELS_SCHEMA))
        .score(features_df)
        .collect()
        == []
    )
