"""Unpivot and aggregate the columns of multiple tables in a single job."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline

from ledgerstar.functions.text import quoted
from ledgerstar.layouts import METADATA_COLUMNS
from ledgerstar.sources.literals import create_literal_df

SKETCH_MERGE_GROUPS = 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def data_columns(df: DataFrame) -> list[str]:
    """Return the ERP source columns, excluding the export's metadata columns."""
    return [column for column in df.columns if column not in METADATA_COLUMNS]


class ColumnSet:
    """Columns from multiple tables, each identified in shuffles by a compact ``column_id``.

    ``columns`` lists (table, column) pairs and defaults to all data columns of all tables.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        columns: Iterable[tuple[str, str]] | None = None,
    ):
        if not tables:
            raise ValueError("there are no tables to look at")
        if columns is None:
            columns = [
                (table, column)
                for table, df in tables.items()
                for column in data_columns(df)
            ]
        self.ids = {
            pair: column_id for column_id, pair in enumerate(sorted(set(columns)))
        }
        self._tables = tables
        self._spark = next(iter(tables.values())).sparkSession

    def names(
        self,
        column_id: str = "column_id",
        table: str = "table_name",
        column: str = "column_name",
    ) -> DataFrame:
        """Return a lookup table from column id to table and column name. Its size depends only on the schemas."""
        rows = [(col_id, *pair) for pair, col_id in self.ids.items()]
        return create_literal_df(
            self._spark, rows, f"{column_id} int, {table} string, {column} string"
        )

    def cells(
        self,
        keep: Sequence[str] = (),
        of: Iterable[str] | None = None,
        per_scan: int | None = None,
    ) -> DataFrame:
        """Unpivot to one row per cell, with ``column_id``, ``value`` as a string and the ``keep`` columns.

        ``of`` selects the tables and defaults to all of them. Each table is scanned once, or ``per_scan``
        columns at a time, which suits columnar storage.
        """
        dfs = []
        for table, first_id, columns in self._by_table(of):
            step = per_scan or len(columns)
            for start in range(0, len(columns), step):
                casts = ", ".join(
                    f"CAST({quoted(column)} AS string)"
                    for column in columns[start : start + step]
                )
                cells = self._tables[table].selectExpr(
                    f"posexplode(array({casts})) AS (place, value)", *keep
                )
                dfs.append(
                    cells.selectExpr(
                        f"place + {first_id + start} AS column_id", "value", *keep
                    )
                )
        return union_all(dfs)

    def value_counts(self) -> DataFrame:
        """Count the ``occurrences`` of each distinct value in each column, including null."""
        return (
            self.cells()
            .groupBy("column_id", "value")
            .agg(expr("count(*) AS occurrences"))
        )

    def measure(self, **aggregates: str) -> DataFrame:
        """Return one row per column with the given SQL aggregates, where ``{0}`` is the column placeholder.

        Each table is scanned once and only the aggregates are shuffled. Empty tables also produce rows.
        """
        return self._aggregated(aggregates).join(self.names(), "column_id")

    def sketch(self, build_sql: str, merge_sql: str) -> DataFrame:
        """Return one row per column with ``row_count``, ``filled_count`` and ``sketch`` (null for an empty table).

        ``build_sql`` is the SQL aggregate that sketches column ``{0}``, and ``merge_sql`` merges sketches.
        Merging runs in two stages because one task can't handle a sketch from every partition of a large table.
        """
        aggregates = {
            "row_count": "count(*)",
            "filled_count": "count({0})",
            "sketch": build_sql,
        }
        partials = self._aggregated(
            aggregates, expr(f"spark_partition_id() % {SKETCH_MERGE_GROUPS} AS merger")
        )
        merged = partials.groupBy("column_id").agg(
            expr("sum(row_count) AS row_count"),
            expr("sum(filled_count) AS filled_count"),
            expr(f"{merge_sql.format('sketch')} AS sketch"),
        )
        return self.names().join(merged, "column_id", "left").fillna(0)

    def _aggregated(
        self, aggregates: Mapping[str, str], *group_by: Column
    ) -> DataFrame:
        fields = ", ".join(
            f"'{name}', {aggregate}" for name, aggregate in aggregates.items()
        )
        dfs = []
        for table, first_id, columns in self._by_table():
            structs = ", ".join(
                f"named_struct('column_id', {first_id + offset}, {fields.format(quoted(column))})"
                for offset, column in enumerate(columns)
            )
            measures = (
                self._tables[table]
                .groupBy(*group_by)
                .agg(expr(f"array({structs}) AS measures"))
            )
            dfs.append(measures.select(inline("measures")))
        return union_all(dfs)

    def _by_table(
        self, tables: Iterable[str] | None = None
    ) -> Iterable[tuple[str, int, list[str]]]:
        for table in tables or self._tables:
            if columns := [
                column for table_name, column in self.ids if table_name == table
            ]:
                yield table, self.ids[table, columns[0]], columns
