"""Shared streaming utilities: source schemas, readers and the micro-batch runner."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerstar.layouts import HEADER_UPDATES, LINE_UPDATES
from ledgerstar.operators.cleaning import TableCleaner
from ledgerstar.sources.exports import ExportFolder
from ledgerstar.sources.lake import Lake

FILES_PER_BATCH = 1000

SCHEMAS = {
    LINE_UPDATES: """
        row_no bigint, extracted_at timestamp_ntz, dl_no bigint, do_domaine int, do_type int, do_piece string,
        do_date string, do_ref string, ct_num string, ar_ref string, ac_refclient string, af_reffourniss string,
        dl_design string, dl_piecebc string, dl_piecebl string, dl_datebc string, dl_datebl string,
        dl_datepl string, dl_qte string, dl_qtebc string, dl_prixunitaire string, dl_montantht string""",
    HEADER_UPDATES: """
        row_no bigint, extracted_at timestamp_ntz, do_domaine int, do_type int, do_piece string, do_ref string,
        do_date string, do_datelivr string, int_catcompta string, ct_numpayeur string, int_expedit string,
        fnt_totalht string, fnt_totalhtnet string, fnt_montanttotaltaxes string, fnt_totalttc string,
        fnt_netapayer string""",
}


def read_raw_stream(
    lake: Lake, source_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read the raw rows of a source table as a stream."""
    return ExportFolder(lake.spark, source_dir).stream(
        table_name, SCHEMAS[table_name], files_per_batch
    )


def read_staged_stream(
    lake: Lake, source_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream the source rows that pass the staging filter. Numbers and dates remain strings."""
    raw_df = read_raw_stream(lake, source_dir, table_name, files_per_batch)
    return TableCleaner(table_name, raw_df.schema).staged(raw_df)


def process_available(
    stream_df: DataFrame,
    lake: Lake,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` on each micro-batch available since the last checkpoint, then stop."""
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{lake.root}/checkpoints/{checkpoint_name}"
    )
    writer.trigger(availableNow=True).start().awaitTermination()
