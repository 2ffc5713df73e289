"""Read ERP tables from a source folder as raw, staged, typed or deduplicated DataFrames.

All DataFrames are lazy plans over the exported files. Methods that take column names prune the
other columns to keep scans and shuffles small.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerstar.functions.conversions import as_amount
from ledgerstar.layouts import (
    ACCOUNTS,
    ARTICLES,
    LINES,
    PURCHASE_DOMAIN,
    SALES_DOMAIN,
    TABLE_PATTERN,
)
from ledgerstar.operators.cleaning import TableCleaner
from ledgerstar.operators.dedupe import keep_first
from ledgerstar.operators.joins import lookup
from ledgerstar.parallel import run_concurrently, map_collecting_errors
from ledgerstar.sources.exports import ExportFolder, read_raw
from ledgerstar.sources.lake import Lake


def compute_line_value() -> Column:
    """Return a staged line's pre-tax value as an exact amount."""
    return as_amount("dl_montantht")


def as_base_rows(df: DataFrame) -> DataFrame:
    """Add a null ``extracted_at`` so base export rows match the extract schema and rank as oldest."""
    return df.withColumn("extracted_at", lit(None).cast("timestamp_ntz"))


class ErpSource:
    """Reader for one ERP source folder. ``tables`` selects which tables the all-table methods cover."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        tables: str | Sequence[str] = TABLE_PATTERN,
    ):
        self.spark = spark
        self.folder = ExportFolder(spark, source_dir, tables)
        self._opened: dict[str, tuple[DataFrame, TableCleaner]] = {}

    def raw(self, table: str) -> DataFrame:
        """Return the table without filtering or cleaning."""
        return self._open(table)[0]

    def cleaner(self, table: str) -> TableCleaner:
        return self._open(table)[1]

    def staged(self, table: str, keyed_by: str | None = None) -> DataFrame:
        """Return rows that pass the staging filter, with numbers and dates unparsed; see ``TableCleaner.is_kept``."""
        return self.cleaner(table).staged(self.raw(table), keyed_by)

    def typed(self, table: str, keyed_by: str | None = None) -> DataFrame:
        """Return the staged rows cast to the staging zone's schema."""
        return self.cleaner(table).typed(self.staged(table, keyed_by))

    def open(self, tables: Iterable[str]) -> None:
        """Load the schemas of several tables concurrently instead of lazily on first use."""
        run_concurrently(self.spark, *(partial(self._open, table) for table in tables))

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return all raw ERP tables by name. Tables that fail to open are logged and skipped."""
        tables, _ = map_collecting_errors(self.spark, self.raw, self.folder.names())
        return tables

    def staged_tables(self) -> dict[str, DataFrame]:
        return {table: self.staged(table) for table in self.raw_tables()}

    def over_readable_tables(
        self, lake: Lake, job: Callable[[dict[str, DataFrame]], DataFrame]
    ) -> DataFrame:
        """Run ``job`` on all staged tables, skipping unreadable ones. The job must write its result.

        A corrupt file may go undetected until it is scanned. If the job fails, each table is therefore
        scanned separately, and the job is retried on the readable ones. Failures are written to the
        ``unreadable_tables`` report.
        """
        tables, failures = map_collecting_errors(
            self.spark, self.staged, self.folder.names()
        )
        try:
            return job(tables)
        except Exception:
            _, scan_failures = map_collecting_errors(
                self.spark,
                lambda name: tables[name].write.save(None, "noop", "append"),
                tables,
            )
            if not scan_failures:
                raise
            failures |= scan_failures
            return job(
                {name: df for name, df in tables.items() if name not in scan_failures}
            )
        finally:
            error_rows = [
                (name, str(error).partition("\n\tat ")[0])
                for name, error in failures.items()
            ]
            lake.reports.write_rows(
                "unreadable_tables", error_rows, "table_name string, error string"
            )

    def staged_with_updates(
        self, table: str, updates_table: str, keyed_by: str | None = None
    ) -> DataFrame:
        """Union a staged table with its incremental extracts; base rows have a null ``extracted_at``."""
        return self.staged(table, keyed_by).unionByName(
            self.staged(updates_table, keyed_by), allowMissingColumns=True
        )

    def accounts(self, *columns: str, **derived_columns: Column) -> DataFrame:
        """Return accounts deduplicated on ``ct_num``, keeping the first row in export order."""
        return _get_first_row_per_key(
            self.staged(ACCOUNTS, keyed_by="ct_num"), "ct_num", columns, derived_columns
        )

    def articles(self, *columns: str, **derived_columns: Column) -> DataFrame:
        """Return articles deduplicated on ``ar_ref``, keeping the first row in export order."""
        return _get_first_row_per_key(
            self.staged(ARTICLES, keyed_by="ar_ref"), "ar_ref", columns, derived_columns
        )

    def lines(self, *columns: str, **derived_columns: Column) -> DataFrame:
        """Return sales and purchase lines with ``do_domaine``, keeping the first staged row per ``dl_no``."""
        keyed_df = self.staged(LINES).filter("dl_no IS NOT NULL")
        deduplicated_df = _get_first_row_per_key(
            keyed_df, "dl_no", ("do_domaine", *columns), derived_columns
        )
        return deduplicated_df.filter(
            f"do_domaine IN ({SALES_DOMAIN}, {PURCHASE_DOMAIN})"
        )

    def sales_lines(self, *columns: str, **derived_columns: Column) -> DataFrame:
        return (
            self.lines(*columns, **derived_columns)
            .filter(f"do_domaine = {SALES_DOMAIN}")
            .drop("do_domaine")
        )

    def purchase_lines(self, *columns: str, **derived_columns: Column) -> DataFrame:
        return (
            self.lines(*columns, **derived_columns)
            .filter(f"do_domaine = {PURCHASE_DOMAIN}")
            .drop("do_domaine")
        )

    def with_family(self, lines: DataFrame) -> DataFrame:
        """Add ``code_famille``, the family code of each line's article, or null if there is none."""
        return lookup(
            lines, self.articles(code_famille=col("fa_codefamille")), ["ar_ref"]
        )

    def _open(self, table: str) -> tuple[DataFrame, TableCleaner]:
        if table not in self._opened:
            raw_df = read_raw(self.folder, table)
            self._opened[table] = raw_df, TableCleaner(table, raw_df.schema)
        return self._opened[table]


def _get_first_row_per_key(
    staged_df: DataFrame,
    key: str,
    columns: tuple[str, ...],
    derived_columns: dict[str, Column],
) -> DataFrame:
    aliased_columns = [expr.alias(name) for name, expr in derived_columns.items()]
    projected_df = staged_df.select(
        key, *columns, *aliased_columns, col("row_no").alias("_order")
    )
    return keep_first(projected_df, [key], ["_order"]).drop("_order")
