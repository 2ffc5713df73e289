"""Join streaming lines and headers on the document key, regardless of arrival order."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, lit

from ledgerstar.functions.text import trimmed
from ledgerstar.layouts import HEADER_UPDATES, LINE_UPDATES
from ledgerstar.operators.joins import lookup
from ledgerstar.plans.incremental.redelivery import BY_WEEK, get_new_rows
from ledgerstar.sources.erp import compute_line_value
from ledgerstar.sources.lake import Lake
from ledgerstar.sources.scratch import materialized
from ledgerstar.streaming.arrivals import (
    FILES_PER_BATCH,
    read_staged_stream,
    process_available,
)

# Maximum difference in extraction time for a line to match a header version.
MATCH_WEEKS = 2
MATCH_DAYS = 7 * MATCH_WEEKS

_DOCUMENT_KEY = ["do_domaine", "do_piece"]


def document_events(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Union staged lines and headers with an ``is_line`` flag, dropping rows with a null document key."""
    common_columns = [
        "row_no",
        "extracted_at",
        "do_domaine",
        trimmed("do_piece").alias("do_piece"),
    ]
    line_events_df = lines_df.select(
        lit(True).alias("is_line"),
        *common_columns,
        "dl_no",
        compute_line_value().alias("line_value"),
    )
    header_events_df = headers_df.select(
        lit(False).alias("is_line"), *common_columns, "ct_numpayeur", "int_expedit"
    )
    return line_events_df.unionByName(
        header_events_df, allowMissingColumns=True
    ).dropna(subset=_DOCUMENT_KEY)


def _compute_time_bucket(offset_days: int = 0) -> Column:
    """Return the bucket index of ``extracted_at`` plus ``offset_days``. Buckets span ``2 * MATCH_DAYS`` days."""
    return expr(
        f"floor((unix_date(date(extracted_at)) + {offset_days}) / {2 * MATCH_DAYS})"
    )


def match_lines_to_headers(
    line_events_df: DataFrame, header_events_df: DataFrame
) -> DataFrame:
    """Join each line to every version of its header extracted within ``MATCH_DAYS`` days of it."""
    # A header's match window overlaps exactly two time buckets. Adding the bucket to the join key avoids
    # comparing the lines of a frequently updated document with every version of its header.
    header_bucket = explode(
        array(_compute_time_bucket(-MATCH_DAYS), _compute_time_bucket(MATCH_DAYS))
    )
    join_keys = [*_DOCUMENT_KEY, "period"]
    lines_df = (
        line_events_df.filter("is_line")
        .withColumn("period", _compute_time_bucket())
        .selectExpr(
            *join_keys,
            "row_no AS line_row_no",
            "dl_no",
            "line_value",
            "extracted_at AS line_extracted_at",
        )
    )
    headers_df = (
        header_events_df.filter("NOT is_line")
        .withColumn("period", header_bucket)
        .selectExpr(
            *join_keys,
            "row_no AS header_row_no",
            "ct_numpayeur",
            "int_expedit",
            "extracted_at AS header_extracted_at",
        )
    )
    is_within_window = (
        f"abs(line_extracted_at - header_extracted_at) <= INTERVAL {MATCH_DAYS} DAYS"
    )
    return (
        lookup(lines_df, headers_df, join_keys, "inner")
        .filter(is_within_window)
        .select(
            "line_row_no",
            "header_row_no",
            *_DOCUMENT_KEY,
            "dl_no",
            "line_value",
            "ct_numpayeur",
            "int_expedit",
            "line_extracted_at",
            "header_extracted_at",
        )
    )


def _get_nearby_weeks(weeks: list[str]) -> set[str]:
    offsets = range(-MATCH_WEEKS, MATCH_WEEKS + 1)
    return {
        str(date.fromisoformat(week) + timedelta(weeks=offset))
        for week in weeks
        for offset in offsets
    }


def stream_match_lines_to_headers(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Join streaming lines to header versions extracted within two weeks of them, and return all matches."""
    lake = Lake(spark, lake_dir)
    events_df = document_events(
        read_staged_stream(lake, source_dir, LINE_UPDATES, files_per_batch),
        read_staged_stream(lake, source_dir, HEADER_UPDATES, files_per_batch),
    )
    state_table = lake.state.table("document_events", BY_WEEK).created(events_df.schema)
    matches_table = lake.marts.table("lines_with_headers").created(
        match_lines_to_headers(state_table.read(), state_table.read()).schema
    )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not (weeks := state_table.partitions_of(batch_df)):
            return
        new_df = materialized(
            get_new_rows(batch_df, state_table, weeks, ["is_line", "row_no"])
        )
        existing_df = state_table.read(_get_nearby_weeks(weeks))
        # Each pair is emitted exactly once, by the batch that contains its later-arriving row.
        matches_table.append(
            match_lines_to_headers(new_df, existing_df.unionByName(new_df)).unionByName(
                match_lines_to_headers(existing_df, new_df)
            ),
            tag=batch_id,
        )
        state_table.append(new_df, tag=batch_id)

    process_available(events_df, lake, "match_lines_to_headers", match_batch)
    return matches_table.read()
