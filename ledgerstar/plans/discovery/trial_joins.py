"""Evaluate candidate joins on the actual data, pairing rows one-to-one to avoid join fan-out."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, regexp_replace, substring_index

from ledgerstar.functions.text import quoted
from ledgerstar.layouts import HEADERS, LINES, TABLE_PATTERN
from ledgerstar.operators.columns import ColumnSet, data_columns, union_all
from ledgerstar.operators.joins import lookup, with_suffixes
from ledgerstar.operators.ordering import with_group_row_number
from ledgerstar.operators.pairing import pair_cells
from ledgerstar.operators.sieve import split_by_bloom_filter
from ledgerstar.parallel import run_concurrently
from ledgerstar.plans.discovery.overlap import JoinCandidates
from ledgerstar.plans.wide.purchases import (
    normalise_document_number,
    filter_purchase_headers,
)
from ledgerstar.sources.erp import ErpSource
from ledgerstar.sources.lake import Lake, Partitioning, Zone
from ledgerstar.sources.scratch import materialized

# Column suffixes for the document side and the compared side of a join.
DOCUMENT_SIDE = "doc"
COMPARED_SIDE = "cmp"
_DOCUMENT_ROW_NO = f"row_no_{DOCUMENT_SIDE}"
_COMPARED_ROW_NO = f"row_no_{COMPARED_SIDE}"
_CANDIDATE_KEY = ["left_id", "right_id"]

BY_CANDIDATE = Partitioning("concat(base_column, '~', target_column)")

# Scanning a few columns at a time splits a paired table across many tasks, so each task's values fit in memory.
COLUMNS_PER_SCAN = 5


def _pair_row_numbers(
    document_cells: DataFrame, compared_cells: DataFrame
) -> DataFrame:
    """Pair the cells of both sides. Full rows are joined back later on their unique row numbers."""
    return pair_cells(document_cells, compared_cells).withColumnsRenamed(
        {"left_row_no": _DOCUMENT_ROW_NO, "right_row_no": _COMPARED_ROW_NO}
    )


def pair_tables(
    erp: ErpSource, base: str, base_key: str, target: str, target_key: str
) -> DataFrame:
    """Join two typed staged tables one-to-one on their keys, suffixing conflicting column names by side."""

    def read_key_cells(table: str, key: str) -> DataFrame:
        return erp.staged(table).selectExpr(
            "0 AS column_id", f"CAST({key} AS string) AS value", "row_no"
        )

    row_pairs = materialized(
        _pair_row_numbers(
            read_key_cells(base, base_key), read_key_cells(target, target_key)
        )
    )

    def read_matched_rows(table: str, row_no_column: str) -> DataFrame:
        # Most rows on the larger side are unmatched, so filter them out before cleaning.
        cleaner = erp.cleaner(table)
        return cleaner.typed(
            cleaner.staged(
                erp.raw(table).join(
                    row_pairs.selectExpr(f"{row_no_column} AS row_no"), "row_no"
                )
            )
        )

    documents = read_matched_rows(base, _DOCUMENT_ROW_NO).drop(base_key)
    compared_df = read_matched_rows(target, _COMPARED_ROW_NO)
    left, right = with_suffixes(
        documents, compared_df, (f"_{DOCUMENT_SIDE}", f"_{COMPARED_SIDE}")
    )
    join_key = right.columns[compared_df.columns.index(target_key)]
    paired_df = row_pairs.join(left, _DOCUMENT_ROW_NO).join(right, _COMPARED_ROW_NO)
    return paired_df.selectExpr(
        *dict.fromkeys([join_key, *left.columns, *right.columns])
    )


def pair_headers_with_lines(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Join headers and lines one-to-one on payer and account code, and write the paired table."""
    paired_df = pair_tables(
        ErpSource(spark, source_dir), HEADERS, "ct_numpayeur", LINES, "ct_num"
    )
    return Lake(spark, lake_dir).reports.write("headers_paired_with_lines", paired_df)


def _add_side_suffix(df: DataFrame, side: str) -> DataFrame:
    return df.toDF(*(f"{column}_{side}" for column in df.columns))


def write_paired_tables(candidates: JoinCandidates, zone: Zone) -> dict[str, DataFrame]:
    """Pair rows for all candidates at once and write one table per target, partitioned by candidate."""
    get_cells = partial(candidates.columns.cells, keep=["row_no"])
    row_pairs = _pair_row_numbers(
        get_cells(of=[candidates.base]), get_cells(of=candidates.targets)
    )
    documents = _add_side_suffix(candidates.tables[candidates.base], DOCUMENT_SIDE)
    matched_documents = materialized(row_pairs.join(documents, _DOCUMENT_ROW_NO))
    column_pairs = candidates.pairs()

    def write_target(target: str) -> DataFrame:
        column_ids = [
            column_id
            for (table, _), column_id in candidates.columns.ids.items()
            if table == target
        ]
        matches = matched_documents.filter(col("right_id").isin(column_ids))
        compared_df, _ = split_by_bloom_filter(
            _add_side_suffix(candidates.tables[target], COMPARED_SIDE),
            matches,
            [_COMPARED_ROW_NO],
        )
        column_order = dict.fromkeys(
            [
                _COMPARED_ROW_NO,
                *_CANDIDATE_KEY,
                *matches.columns,
                *column_pairs.columns,
                *compared_df.columns,
            ]
        )
        paired_df = (
            matches.join(compared_df, _COMPARED_ROW_NO)
            .join(broadcast(column_pairs), _CANDIDATE_KEY)
            .select(*map(quoted, column_order))
        )
        return zone.table(f"paired_{target}", BY_CANDIDATE).replace(paired_df)

    return dict(
        zip(
            candidates.targets,
            run_concurrently(
                zone.spark, *(partial(write_target, t) for t in candidates.targets)
            ),
        )
    )


def count_paired_duplicates(
    candidates: JoinCandidates, paired_tables: dict[str, DataFrame]
) -> DataFrame:
    """Return the size of each candidate's paired table and the duplicate count of each of its columns."""
    columns = ColumnSet(
        paired_tables,
        [
            (target, f"{column}_{side}")
            for target in paired_tables
            for side, table in (
                (DOCUMENT_SIDE, candidates.base),
                (COMPARED_SIDE, target),
            )
            for column in data_columns(candidates.tables[table])
        ],
    )
    # Pack the candidate and column ids into a single integer for the distinct() shuffle.
    radix = max(len(candidates.columns.ids), len(columns.ids))
    cells = columns.cells(keep=_CANDIDATE_KEY, per_scan=COLUMNS_PER_SCAN)
    distinct_values = cells.selectExpr(
        f"(left_id * {radix}L + right_id) * {radix} + column_id AS place", "value"
    ).distinct()
    distinct_counts = (
        distinct_values.groupBy("place")
        .count()
        .selectExpr(
            f"int(place DIV {radix * radix}) AS left_id",
            f"int(place DIV {radix} % {radix}) AS right_id",
            f"int(place % {radix}) AS column_id",
            "count AS value_count",
        )
    )
    row_counts = (
        union_all(df.select(*_CANDIDATE_KEY) for df in paired_tables.values())
        .groupBy(*_CANDIDATE_KEY)
        .count()
    )
    duplicate_counts = distinct_counts.join(row_counts, _CANDIDATE_KEY).selectExpr(
        *_CANDIDATE_KEY,
        "column_id",
        "count AS row_count",
        "count - value_count AS duplicate_count",
    )
    report = (
        duplicate_counts.join(candidates.pairs(), _CANDIDATE_KEY)
        .join(columns.names(column="suffixed"), "column_id")
        .select(
            "base_column",
            "target_table",
            "target_column",
            substring_index("suffixed", "_", -1).alias("side"),
            regexp_replace("suffixed", "_[^_]+$", "").alias("column_name"),
            "row_count",
            candidates.paired_width().alias("column_count"),
            "duplicate_count",
        )
    )
    return report.filter(
        f"NOT (side = '{DOCUMENT_SIDE}' AND column_name = base_column)"
    )


def join_result_duplicates(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    tables: str | Sequence[str] = TABLE_PATTERN,
) -> DataFrame:
    """Write the paired table for each header join that has matches, and report its duplicate counts."""
    erp = ErpSource(spark, source_dir, tables)
    lake = Lake(spark, lake_dir)

    def write_report(staged_tables: Mapping[str, DataFrame]) -> DataFrame:
        candidates = JoinCandidates(staged_tables)
        report = count_paired_duplicates(
            candidates, write_paired_tables(candidates, lake.reports)
        )
        return lake.reports.table(
            "paired_duplicates", Partitioning("target_table")
        ).replace(report)

    return erp.over_readable_tables(lake, write_report)


def get_purchase_document_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the typed staged lines of purchase documents, numbered within each document."""
    document_numbers = (
        filter_purchase_headers(headers).select("bon_de_commande").distinct()
    )
    detail_columns = ["dl_no", "ar_ref", "dl_design", "dl_qte", "dl_montantht"]
    purchase_lines = lookup(
        lines.select("row_no", normalise_document_number(), *detail_columns),
        document_numbers,
        ["bon_de_commande"],
        "left_semi",
    )
    numbered_lines = with_group_row_number(
        purchase_lines, ["bon_de_commande"], ["row_no"], "line_no"
    )
    return numbered_lines.select(
        "row_no", "bon_de_commande", "line_no", *detail_columns
    )


def lines_of_purchase_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all lines of each purchase document; the purchase fact table keeps only the first."""
    erp = ErpSource(spark, source_dir)
    return get_purchase_document_lines(
        erp.staged(HEADERS, keyed_by="do_piece"), erp.typed(LINES, keyed_by="do_piece")
    )
