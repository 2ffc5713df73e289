"""Detect changes between re-extracted lines and the base export before loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, when

from ledgerstar.functions.money import TOTAL_TYPE, zero_if_null
from ledgerstar.functions.text import quoted
from ledgerstar.layouts import LINE_UPDATES, LINES
from ledgerstar.operators.columns import data_columns
from ledgerstar.operators.dedupe import keep_first, keep_latest
from ledgerstar.operators.joins import lookup
from ledgerstar.sources.erp import ErpSource, compute_line_value


def line_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare each line in ``new_df`` with its match in ``old_df``. Both must be typed and have a ``value`` column."""
    compare_columns = sorted(
        set(data_columns(old_df)) & set(new_df.columns) - {"dl_no", "value"}
    )
    joined_df = new_df.alias("new").join(old_df.alias("old"), "dl_no", "left")
    changed_columns = concat_ws(
        ",",
        *(
            when(expr(f"NOT new.{quoted(c)} <=> old.{quoted(c)}"), c)
            for c in compare_columns
        ),
    )
    return joined_df.select(
        "dl_no",
        "new.extracted_at",
        when(col("old.row_no").isNotNull(), changed_columns).alias("differing"),
        (zero_if_null("new.value") - zero_if_null("old.value"))
        .cast(TOTAL_TYPE)
        .alias("value_change"),
    ).selectExpr(
        "dl_no",
        "extracted_at",
        """CASE
            WHEN differing IS NULL THEN 'inserted'
            WHEN differing = '' THEN 'unchanged'
            ELSE 'changed'
        END AS change_kind""",
        "nullif(differing, '') AS changed_columns",
        "value_change",
    )


def detect_line_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify re-extracted lines as inserted, changed or unchanged, and list the changed columns.

    Lines are compared after type casting, so ``12`` and ``12.0`` are the same quantity.
    """
    erp = ErpSource(spark, source_dir)
    updates_df = erp.staged(LINE_UPDATES).filter("dl_no IS NOT NULL")
    # Extracts affect few base lines, so filter with a semi join before sorting or casting.
    affected_df = lookup(
        erp.staged(LINES), updates_df.select("dl_no").distinct(), ["dl_no"], "left_semi"
    )
    old_df, new_df = (
        erp.cleaner(table).typed(lines_df.withColumn("value", compute_line_value()))
        for table, lines_df in (
            (LINES, keep_first(affected_df, ["dl_no"])),
            (LINE_UPDATES, keep_latest(updates_df, ["dl_no"])),
        )
    )
    return line_changes(old_df, new_df)
