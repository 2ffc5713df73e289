"""Streaming results must not depend on row order, batch boundaries, duplicate delivery or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerstar.jobs import JOBS
from ledgerstar.sources.lake import Lake
from tests.support import (
    SCHEMAS,
    assert_matches_sql,
    failing_write,
    collect_sorted,
    fetch_sql_records,
    write_source,
)

STREAMED_TABLES = ("docligne_updates", "docentete_updates", "raw_files")

# The last table each stream writes in a micro-batch. Failing that write leaves the batch partially written.
LAST_WRITES = {
    "stream_ingest_files": "manifest",
    "stream_stage_lines": "quarantine/docligne_updates",
    "stream_upsert_lines": "current_lines",
    "stream_daily_sales": "daily_sales",
    "stream_match_lines_to_headers": "document_events",
    "stream_extract_quality": "extract_quality",
}


class LandingZone:
    """A source directory that receives the streamed tables in three shuffled, overlapping batches."""

    def __init__(self, source_dir: str, landing_dir: Path):
        self.folder = landing_dir
        self._tables = {
            table: pq.read_table(f"{source_dir}/{table}.parquet") for table in SCHEMAS
        }
        write_source(
            landing_dir,
            STREAMED_TABLES,
            **{table: rows.to_pylist() for table, rows in self._tables.items()},
        )
        for table in STREAMED_TABLES:
            (landing_dir / f"{table}.parquet").mkdir()

    def deliver(self, batch_index: int) -> None:
        for table in STREAMED_TABLES:
            rows = self._tables[table]
            shuffled_indices = random.Random(8).sample(range(len(rows)), len(rows))
            batch = rows.take(shuffled_indices[batch_index::3] + shuffled_indices[:10])
            pq.write_table(
                batch, self.folder / f"{table}.parquet" / f"{batch_index}.parquet"
            )


@pytest.mark.parametrize("name", LAST_WRITES)
def test_stream_handles_out_of_order_rows_redelivery_and_write_failure(
    spark, awkward_source, tmp_path, lake_dir, name
):
    landing = LandingZone(awkward_source, tmp_path / "landing")

    def run_stream():
        return JOBS[name](spark, str(landing.folder), lake_dir, files_per_batch=1)

    run_stream()
    landing.deliver(0)
    with failing_write(LAST_WRITES[name]):
        run_stream()
    landing.deliver(1)
    landing.deliver(2)
    assert_matches_sql(run_stream(), name, awkward_source)

    lake = Lake(spark, lake_dir)
    if name == "stream_ingest_files":
        manifest = fetch_sql_records(name, awkward_source)
        assert lake.raw_files.read("records").count() == sum(
            file["record_count"] or 0 for file in manifest
        )
        assert lake.quarantine.read("raw_files").count() == sum(
            file["status"] == "unreadable" for file in manifest
        )
    if name == "stream_stage_lines":
        validated_rows = fetch_sql_records("screened_lines", awkward_source)
        dropped_rows = [
            (row["row_no"], row["reason"])
            for row in validated_rows
            if row["extracted_at"] and row["reason"]
        ]
        assert (
            collect_sorted(lake.quarantine.read("docligne_updates"), "row_no", "reason")
            == dropped_rows
        )
