"""Write staging tables and, in the same pass, count the rows each rule dropped or backfilled."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from ledgerstar.functions.text import quoted
from ledgerstar.layouts import CATALOGUE, HEADERS, LINES, TABLE_PATTERN
from ledgerstar.operators.cleaning import NO_REFERENCE, TableCleaner
from ledgerstar.parallel import map_collecting_errors
from ledgerstar.sources.exports import ExportFolder, TableSource, read_raw
from ledgerstar.sources.lake import Lake, Zone

log = logging.getLogger(__name__)

REPORT_SCHEMA = """table_name string, raw_rows bigint, junk_rows bigint, no_reference_rows bigint,
    backfilled_rows bigint, staged_rows bigint, status string"""

_COUNTER_EXPRS = (
    "count(*) AS raw_rows",
    f"count_if(_reason != '{NO_REFERENCE}') AS junk_rows",
    f"count_if(_reason = '{NO_REFERENCE}') AS no_reference_rows",
    "count_if(_reason IS NULL AND _backfilled) AS backfilled_rows",
    "coalesce(sum(IF(_reason IS NULL, _unreadable, 0)), 0) AS unreadable_values",
    "count_if(_reason IS NULL) AS staged_rows",
)


@dataclass(frozen=True)
class StagingCounts:
    raw_rows: int
    junk_rows: int
    no_reference_rows: int
    backfilled_rows: int
    unreadable_values: int
    staged_rows: int

    def report_row(self) -> tuple:
        status = "written" if self.staged_rows else "skipped"
        return (
            self.raw_rows,
            self.junk_rows,
            self.no_reference_rows,
            self.backfilled_rows,
            self.staged_rows,
            status,
        )


def _count_non_null(columns: Iterable[str]) -> Column:
    return expr(
        " + ".join(f"int({quoted(column)} IS NOT NULL)" for column in columns) or "0"
    )


def _clean_and_flag(raw: DataFrame, cleaner: TableCleaner) -> DataFrame:
    """Clean and cast every raw row, adding the audit columns used by ``_COUNTER_EXPRS``."""
    note_columns = cleaner.layout.delivery_note[:1]
    cast_columns = list(cleaner.conversions())
    untyped = cleaner.with_nulls(raw.withColumn("_reason", cleaner.drop_reason()))
    untyped = untyped.withColumns(
        {
            "_notes": _count_non_null(note_columns),
            "_texts": _count_non_null(cast_columns),
        }
    )
    typed = cleaner.typed(cleaner.with_delivery_notes(untyped))
    return typed.withColumns(
        {
            "_backfilled": _count_non_null(note_columns) > col("_notes"),
            "_unreadable": col("_texts") - _count_non_null(cast_columns),
        }
    )


def stage_table(source: TableSource, name: str, staging: Zone) -> StagingCounts:
    """Clean one table and overwrite its staging table. If no rows remain, no data is written."""
    raw = read_raw(source, name)
    cleaner = TableCleaner(name, raw.schema)
    flagged = _clean_and_flag(raw, cleaner)
    counters = [expr(counter) for counter in _COUNTER_EXPRS]
    observation = Observation()
    valid_rows = (
        flagged.observe(observation, *counters)
        .filter("_reason IS NULL")
        .selectExpr(*map(quoted, raw.columns))
    )

    if raw.filter(cleaner.is_kept()).isEmpty():
        staging.table(name).clear(valid_rows.schema)
        counts = StagingCounts(**flagged.agg(*counters).first().asDict())
    else:
        staging.write(name, valid_rows)
        counts = StagingCounts(**observation.get)
    log.info("staged %s: %s", name, counts)
    return counts


def stage_all_tables(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    tables: str | Sequence[str] = TABLE_PATTERN,
) -> DataFrame:
    """Stage every ERP table in a folder and return per-table counts of the rows each rule dropped or backfilled.

    A table that can't be staged gets the status ``failed`` and doesn't block the others.
    """
    source = ExportFolder(spark, source_dir, tables)
    lake = Lake(spark, lake_dir)
    results, errors = map_collecting_errors(
        spark, lambda name: stage_table(source, name, lake.staging), source.names()
    )
    rows = [(name, *counts.report_row()) for name, counts in results.items()]
    rows += [(name, None, None, None, None, None, "failed") for name in errors]
    return lake.reports.write_rows("staging", rows, REPORT_SCHEMA)


def _stage_and_read(
    spark: SparkSession, source_dir: str, lake_dir: str | None, name: str
) -> DataFrame:
    staging = Lake(spark, lake_dir).staging
    stage_table(ExportFolder(spark, source_dir), name, staging)
    return staging.read(name)


def stage_lines(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean and cast the document lines, backfilling delivery note numbers from their descriptions."""
    return _stage_and_read(spark, source_dir, lake_dir, LINES)


def stage_headers(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean the document headers and parse their dates and totals."""
    return _stage_and_read(spark, source_dir, lake_dir, HEADERS)


def stage_supplier_articles(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean the suppliers' catalogues, dropping entries that lack the supplier's article code."""
    return _stage_and_read(spark, source_dir, lake_dir, CATALOGUE)
