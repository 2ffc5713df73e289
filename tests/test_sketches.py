"""Check sketch estimates against exact results, within each job's documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerstar.operators.columns import ColumnSet
from ledgerstar.plans.profiling.sketches import (
    JOIN_COLUMNS,
    PERCENTILES,
    estimate_amount_quantiles,
    approx_amount_quantiles,
    approx_distinct_counts,
    approx_hot_keys,
    approx_join_key_overlap,
    find_frequent_values,
    estimate_overlaps,
)
from ledgerstar.sources.literals import create_literal_df
from tests.support import collect_sorted, fetch_sql_records


@pytest.fixture(params=["awkward_source", "medium_source"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def collect_values_by_column(query_name: str, source: str) -> dict:
    values = defaultdict(list)
    for cell in fetch_sql_records(query_name, source):
        values[cell["table_name"], cell["column_name"]].append(cell["value"])
    return values


def test_distinct_counts_are_within_five_percent(spark, source):
    values = collect_values_by_column("source_cells", source)
    estimates = collect_sorted(approx_distinct_counts(spark, source))
    assert len(estimates) == 62
    for table, column, row_count, non_null_count, estimate in estimates:
        assert (row_count, non_null_count) == (
            len(values[table, "row_no"]),
            len(values[table, column]),
        )
        assert estimate == pytest.approx(
            len(set(values[table, column])), rel=0.05, abs=2
        )
        assert estimate <= non_null_count


def test_overlap_error_is_within_five_percent_of_union_size(spark, source):
    distinct_values = defaultdict(
        set,
        {
            column: set(values)
            for column, values in collect_values_by_column(
                "staged_cells", source
            ).items()
        },
    )
    estimates = collect_sorted(approx_join_key_overlap(spark, source))
    assert len(estimates) == 1495
    for table_a, column_a, table_b, column_b, jaccard, intersection_size in estimates:
        a = distinct_values[table_a, column_a]
        b = distinct_values[table_b, column_b]
        assert table_a < table_b
        assert abs(jaccard - len(a & b) / max(len(a | b), 1)) <= 0.05
        assert abs(intersection_size - len(a & b)) <= 2 + 0.05 * len(a | b)


def test_overlaps_are_accurate_when_cardinality_exceeds_sketch_size(spark):
    tables = {
        "a": spark.range(600_000),
        "b": spark.range(300_000, 900_000),
        "c": spark.range(0),
    }
    (_, _, jaccard, intersection_size), *empty_table_pairs = collect_sorted(
        estimate_overlaps(ColumnSet(tables)).drop("column_a", "column_b")
    )
    assert (jaccard, intersection_size) == (
        pytest.approx(1 / 3, abs=0.02),
        pytest.approx(300_000, rel=0.05),
    )
    assert empty_table_pairs == [("a", "c", 0, 0), ("b", "c", 0, 0)]


def test_quantiles_are_input_values_within_rank_error(spark, source):
    groups = defaultdict(list)
    for row in fetch_sql_records("first_lines", source):
        if row["do_domaine"] in (0, 1) and row["value"] is not None:
            groups[row["do_domaine"], row["dated"] and row["dated"].year].append(
                row["value"]
            )
    estimates = collect_sorted(approx_amount_quantiles(spark, source))
    assert len(estimates) == len(groups) * len(PERCENTILES)
    for domain, year, percentile, count, estimate in estimates:
        values = sorted(groups[domain, year])
        ranks = range(
            bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
        )
        assert count == len(values)
        assert any(
            abs(rank - count * percentile / 100) <= 1 + count / 1000 for rank in ranks
        )


def test_quantiles_preserve_decimal_precision_of_large_amounts(spark):
    amounts = [Decimal("12345678901234.567891"), Decimal("99999999999999.999999")]
    df = create_literal_df(
        spark, [(None, value) for value in amounts], "annee int, value decimal(20,6)"
    )
    assert collect_sorted(estimate_amount_quantiles(df, ["annee"], [50, 99])) == [
        (None, 50, 2, amounts[0]),
        (None, 99, 2, amounts[1]),
    ]


def test_hot_keys_include_all_above_one_percent_and_none_below_half_a_percent(
    spark, source
):
    lines = fetch_sql_records("staged_lines", source)
    counts = Counter(
        (column, row[column])
        for row in lines
        for column in JOIN_COLUMNS
        if row[column] is not None
    )
    hot_keys = {
        (column, value): stats
        for column, value, *stats in collect_sorted(approx_hot_keys(spark, source))
    }
    assert {key for key, count in counts.items() if count > 0.01 * len(lines)} <= set(
        hot_keys
    )
    for key, (estimate, total) in hot_keys.items():
        assert total == len(lines)
        assert abs(estimate - counts[key]) <= 0.005 * total <= counts[key]


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_size(spark):
    df = spark.range(500_000).selectExpr(
        "CASE WHEN id % 95 = 0 THEN -1 WHEN id % 210 = 1 THEN -2 ELSE id END AS key"
    )
    assert collect_sorted(find_frequent_values(ColumnSet({"t": df})), "key_value") == [
        ("-1",)
    ]


def test_quantiles_distinguish_amounts_that_round_to_the_same_double(spark):
    amounts = [
        Decimal("99999999999999") + Decimal(step).scaleb(-6) for step in range(1000)
    ]
    df = create_literal_df(
        spark, [(1, amount) for amount in amounts], "annee int, value decimal(20,6)"
    )
    assert collect_sorted(
        estimate_amount_quantiles(df, ["annee"], [1, 50]), "value_estimate"
    ) == [(amounts[9],), (amounts[499],)]
