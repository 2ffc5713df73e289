"""Staging rules for filtering and cleaning raw rows.

Every rule operates on a single row, so cleaning needs no shuffle and also works on streaming DataFrames.
"""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from pyspark.sql.types import (
    BooleanType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from ledgerstar.functions.conversions import CONVERTERS, as_number_sql
from ledgerstar.functions.documents import delivery_note_in
from ledgerstar.functions.text import is_missing_sql, null_if_missing_sql, quoted
from ledgerstar.layouts import METADATA_COLUMNS, TableLayout, get_layout

log = logging.getLogger(__name__)

EMPTY = "empty"
ZEROS = "zeros"
NO_REFERENCE = "no_reference"


def _get_applicable_rules(table: str, columns: list[str]) -> TableLayout:
    """Return the table's layout, excluding rules that depend on missing columns."""
    layout = get_layout(table)
    missing_columns = {
        *layout.readings,
        *layout.needs_any,
        *layout.delivery_note,
    } - set(columns)
    if missing_columns:
        log.warning(
            "%s has no %s; the rules that need them are skipped",
            table,
            ", ".join(sorted(missing_columns)),
        )
    return replace(
        layout,
        readings={
            column: kind
            for column, kind in layout.readings.items()
            if column not in missing_columns
        },
        needs_any=(
            layout.needs_any if missing_columns.isdisjoint(layout.needs_any) else ()
        ),
        delivery_note=(
            layout.delivery_note
            if missing_columns.isdisjoint(layout.delivery_note)
            else ()
        ),
    )


class TableCleaner:
    """Applies one table's staging rules, limited to the columns present in its export."""

    def __init__(self, table: str, schema: StructType):
        self.layout = _get_applicable_rules(table, schema.names)
        self._fields = {
            field.name: field for field in schema if field.name not in METADATA_COLUMNS
        }

    def staged(self, raw_df: DataFrame, keyed_by: str | None = None) -> DataFrame:
        """Keep valid rows, set missing strings to null and fill in delivery notes, without converting types."""
        return self.with_delivery_notes(
            self.with_nulls(raw_df.filter(self.is_kept(keyed_by)))
        )

    def dropped(self, raw_df: DataFrame) -> DataFrame:
        """Return the rejected rows unchanged, with an added ``reason`` column."""
        return raw_df.filter(~self.is_kept()).withColumn("reason", self.drop_reason())

    def is_kept(self, keyed_by: str | None = None) -> Column:
        """Return a predicate for raw rows that have a non-blank, non-zero value and meet the layout's requirements.

        ``keyed_by`` names a plain string column; rows where it is missing are also excluded. A row with a
        required string can't be all blanks and zeros, so that check, which reads every column, is then skipped.
        """
        return F.expr(self._is_kept(keyed_by))

    def drop_reason(self) -> Column:
        """Return a raw row's rejection reason (``empty``, ``zeros``, ``no_reference``), or null if it is valid."""
        return F.expr(f"""CASE
            WHEN {self._is_kept()} THEN NULL
            WHEN {self._all_missing(self._fields)} THEN '{EMPTY}'
            WHEN {self._is_junk()} THEN '{ZEROS}'
            ELSE '{NO_REFERENCE}'
        END""")

    def with_nulls(self, df: DataFrame) -> DataFrame:
        string_cols = {
            name
            for name, field in self._fields.items()
            if isinstance(field.dataType, StringType)
        }
        return df.selectExpr(
            *(
                (
                    f"{null_if_missing_sql(quoted(c))} AS {quoted(c)}"
                    if c in string_cols
                    else quoted(c)
                )
                for c in df.columns
            )
        )

    def with_delivery_notes(self, df: DataFrame) -> DataFrame:
        """Fill null delivery notes from the description, never overwriting existing values."""
        if not self.layout.delivery_note:
            return df
        note_col, description_col = self.layout.delivery_note
        return df.withColumn(
            note_col, coalesce(note_col, delivery_note_in(description_col))
        )

    def conversions(self) -> dict[str, Column]:
        """Return the type conversion expression for each typed column of the staging table."""
        if not self.layout.stored_typed:
            return {}
        return {
            column: CONVERTERS[kind](column)
            for column, kind in self.layout.readings.items()
        }

    def typed(self, staged_df: DataFrame) -> DataFrame:
        """Convert staged rows to their storage types. Unparseable values become null; no rows are dropped."""
        return staged_df.withColumns(
            {
                c: expr
                for c, expr in self.conversions().items()
                if c in staged_df.columns
            }
        )

    def _is_kept(self, keyed_by: str | None = None) -> str:
        required_groups = [
            group
            for group in (self.layout.needs_any, [keyed_by] if keyed_by else [])
            if group
        ]
        drop_conditions = [self._all_missing(group) for group in required_groups] or [
            self._is_junk()
        ]
        return " AND ".join(f"NOT ({condition})" for condition in drop_conditions)

    def _all_missing(self, columns) -> str:
        return (
            " AND ".join(self._is_missing(self._fields[column]) for column in columns)
            or "true"
        )

    def _is_junk(self) -> str:
        return (
            " AND ".join(
                f"({self._is_missing(f)} OR {self._is_zero(f)})"
                for f in self._fields.values()
            )
            or "true"
        )

    @staticmethod
    def _is_missing(field: StructField) -> str:
        column = quoted(field.name)
        return (
            is_missing_sql(column)
            if isinstance(field.dataType, StringType)
            else f"{column} IS NULL"
        )

    def _is_zero(self, field: StructField) -> str:
        """Return a SQL predicate for zero or false. In a non-numeric string column, ``0`` is an ordinary value."""
        column = quoted(field.name)
        if isinstance(field.dataType, NumericType):
            return f"{column} = 0"
        if isinstance(field.dataType, BooleanType):
            return f"NOT {column}"
        if self.layout.readings.get(field.name) in ("number", "integer"):
            return f"{as_number_sql(column)} <=> 0"
        return "false"
