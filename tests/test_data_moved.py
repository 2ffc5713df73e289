"""Tests for the shuffle and write volume of jobs. All rows are synthetic."""

from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerstar.operators import sieve as sieves
from ledgerstar.operators.joins import broadcast_if_small, lookup
from ledgerstar.plans.discovery.dependencies import column_dependencies
from ledgerstar.plans.discovery.overlap import JoinCandidates
from ledgerstar.plans.discovery.trial_joins import (
    count_paired_duplicates,
    write_paired_tables,
)
from ledgerstar.plans.wide.sales import with_articles, with_customers
from ledgerstar.sources.formats import MARKED_CSV
from ledgerstar.sources.lake import Lake
from ledgerstar.sources.literals import create_literal_df
from ledgerstar.sources.scratch import materialized
from tests.support import get_executed_plan, collect_sorted, settings


@contextmanager
def shuffled(spark):
    """Measure the block's shuffle write size, available as ``bytes`` on the yielded object after exit."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    metrics = SimpleNamespace()
    bytes_before = get_total_shuffle_bytes()
    yield metrics
    metrics.bytes = get_total_shuffle_bytes() - bytes_before


def incompressible_text_expr(seed: str, num_digests: int = 1) -> str:
    """Build a SQL expression for a string of 128 characters per digest that shuffle compression can't shrink."""
    digests = (f"sha2(concat({seed}, '-{i}'), 512)" for i in range(num_digests))
    return f"concat({', '.join(digests)})"


@pytest.mark.parametrize("words", [1, sieves.SIEVE_WORDS])
def test_duplicate_prefilter_preserves_all_rows_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieves, "SIEVE_WORDS", words)
    df = spark.range(1000).selectExpr("id", "nullif(id % 900, 0) AS key")
    candidate_ids, unique_ids = (
        [n for (n,) in collect_sorted(split_df, "id")]
        for split_df in sieves.split_possible_duplicates(df, ["key"])
    )
    assert sorted(candidate_ids + unique_ids) == list(range(1000))
    assert set(unique_ids) <= set(range(100, 900))


def test_dependents_of_nearly_unique_column_are_shuffled_only_for_duplicate_keys(
    spark, like_a_cluster
):
    dependent_exprs = [
        f"{incompressible_text_expr('IF(id = 4000, -1, id % 4000)', 4)} AS text",
        "nullif(id % 4000 % 2, 0) AS odd",
    ]
    df = spark.range(4100).selectExpr("id % 4000 AS key", *dependent_exprs)
    with shuffled(spark) as metrics:
        actual = collect_sorted(column_dependencies("t", df))
    assert [row[2:] for row in actual if row[1] == "key"] == [
        ("odd", 2050, 2000, 0, 0),
        ("text", 4100, 4000, 1, 1),
    ]
    assert metrics.bytes < 3 * 4100 * 512


def test_trial_joins_do_not_shuffle_unmatched_rows_or_stored_pairs(
    spark, lake_dir, like_a_cluster
):
    headers_df = spark.range(20).selectExpr(
        "id AS row_no", "concat('D', id) AS do_piece"
    )
    lines_df = spark.range(4000).selectExpr(
        "id AS row_no",
        "concat('D', id % 40) AS piece",
        f"{incompressible_text_expr('id', 4)} AS text",
    )
    candidates = JoinCandidates({"f_docentete": headers_df, "lines": lines_df})
    with shuffled(spark) as metrics:
        report_df = count_paired_duplicates(
            candidates, write_paired_tables(candidates, Lake(spark, lake_dir).reports)
        )
        assert collect_sorted(
            report_df, "column_name", "row_count", "duplicate_count"
        ) == [("piece", 20, 0), ("text", 20, 0)]
    assert metrics.bytes < 4000 * 512 / 4
    assert "REPARTITION" not in get_executed_plan(report_df)


def make_facts(spark, num_rows: int):
    """Build sales fact rows of about 512 bytes each."""
    return spark.range(num_rows).selectExpr(
        "id AS dl_no", f"{incompressible_text_expr('id', 4)} AS num_bl"
    )


def test_stored_tables_are_compressed(spark, lake_dir):
    table = Lake(spark, lake_dir).marts.table("facts")
    assert collect_sorted(table.replace(make_facts(spark, 4000))) == collect_sorted(
        make_facts(spark, 4000)
    )
    assert table.size()[1] < 0.7 * 4000 * 512


def test_raw_csv_uses_minimal_quoting(spark, lake_dir):
    df = create_literal_df(
        spark, [(1, "a"), (2, "b,c"), (None, None)], "n int, text string"
    ).coalesce(1)
    table = Lake(spark, lake_dir).raw.table("t")
    assert collect_sorted(table.replace(df, file_format="csv")) == collect_sorted(df)
    assert table.size() == (1, len('n,text\n1,a\n2,"b,c"\n,\n'))
    assert collect_sorted(
        table.replace(df.select("text"), file_format="csv")
    ) == collect_sorted(df, "text")


def test_merge_on_read_does_not_shuffle_unchanged_rows(spark, lake_dir, like_a_cluster):
    table = Lake(spark, lake_dir).marts.table("facts")
    table.replace(make_facts(spark, 4000))
    table.amend(
        spark.range(3999, 4001).selectExpr("id AS dl_no", "'new' AS num_bl"), ["dl_no"]
    )
    with shuffled(spark) as metrics:
        assert collect_sorted(table.read()) == [
            *collect_sorted(make_facts(spark, 3999)),
            (3999, "new"),
            (4000, "new"),
        ]
    assert metrics.bytes < 4000 * 512 / 4


@pytest.fixture
def small_broadcasts(spark):
    """Set the broadcast threshold below Spark's estimate for ``make_long_description_rows``; its keys alone still fit."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        yield


def make_long_description_rows(spark, *columns: str):
    """Materialize 200 rows whose size is dominated by a long description column."""
    return materialized(
        spark.range(2, 202, numPartitions=1).selectExpr(
            *columns, f"{incompressible_text_expr('id', 16)} AS designation"
        )
    )


def test_table_above_threshold_is_not_broadcast(spark, small_broadcasts):
    lookup_df = make_long_description_rows(spark, "id")
    assert "Broadcast" not in get_executed_plan(
        lookup(spark.range(9000), broadcast_if_small(lookup_df), ["id"])
    )


def test_lines_are_enriched_without_shuffle_when_lookup_columns_are_small(
    spark, small_broadcasts
):
    code_exprs = (
        f"string(id) AS {column}"
        for column in ("ar_ref", "fa_codefamille", "ct_num", "ct_intitule")
    )
    master_df = make_long_description_rows(spark, "id AS row_no", *code_exprs)
    schema = (
        "row_no bigint, fa_codefamille string, fa_central string, fa_intitule string"
    )
    families_df = create_literal_df(spark, [(1, "2", "JOINTS", "PLATS")], schema)
    lines_df = spark.range(9000).selectExpr(
        "string(id % 300) AS code_article", "string(id % 300) AS code_client"
    )
    enriched_df = with_customers(
        with_articles(lines_df, master_df, families_df), master_df
    )
    assert "hashpartitioning" not in get_executed_plan(enriched_df)
    assert (
        enriched_df.filter(
            "code_famille = code_article AND raison_sociale = code_client"
        ).count()
        == 6000
    )


def test_lookup_shuffles_no_more_than_plain_join(spark, like_a_cluster):
    df = spark.range(0, 50_000, numPartitions=2).selectExpr(
        "1 AS size", "concat('C', id) AS code"
    )
    lookup_df = create_literal_df(
        spark, [("C7", 2), (None, 3)], "code string, size int"
    )
    with shuffled(spark) as join_metrics:
        expected = collect_sorted(df.join(lookup_df, "code", "left"))
    with shuffled(spark) as lookup_metrics:
        assert collect_sorted(lookup(df, lookup_df, ["code"])) == expected
    assert lookup_metrics.bytes < 1.1 * join_metrics.bytes


@pytest.mark.parametrize(
    ("file_format", "header"), [("csv", "id,text"), (MARKED_CSV, "\ufeffid,text")]
)
def test_large_csv_table_is_split_into_files_with_headers(
    spark, lake_dir, file_format, header
):
    table = Lake(spark, lake_dir).raw.table("t")
    df = spark.range(0, 250_000, numPartitions=1).selectExpr("id", "'a' AS text")
    assert table.replace(df, file_format=file_format).distinct().count() == 250_000
    files = [
        file.read_text("utf-8").splitlines()
        for file in Path(*table.folders()).glob("*.csv")
    ]
    assert sorted((lines[0], len(lines) - 1) for lines in files) == [
        (header, n) for n in (50_000, 100_000, 100_000)
    ]
