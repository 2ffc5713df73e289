"""Streaming ingestion of CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ledgerstar.layouts import RAW_FILES
from ledgerstar.operators.csv_files import UNREADABLE, file_records, parse_files
from ledgerstar.operators.dedupe import keep_first
from ledgerstar.parallel import run_concurrently
from ledgerstar.plans.raw_files.inventory import file_inventory
from ledgerstar.plans.raw_files.records import BY_TABLE
from ledgerstar.sources.lake import Lake, Partitioning, Table
from ledgerstar.sources.raw_files import stream_raw_files
from ledgerstar.sources.scratch import checkpoint_eagerly, materialized
from ledgerstar.streaming.arrivals import FILES_PER_BATCH, process_available

BY_FILE_ID = Partitioning("pmod(file_id DIV 10000, 64)")


def get_new_files(batch_df: DataFrame, manifest_table: Table) -> DataFrame:
    """Return files not yet in the manifest, deduplicated by ``file_id``. Only duplicated files are shuffled."""
    id_counts_df = materialized(batch_df.groupBy("file_id").count())
    ingested_ids_df = (
        manifest_table.read(manifest_table.partitions_of(id_counts_df))
        .select("file_id")
        .join(id_counts_df, "file_id", "left_semi")
    )
    flagged_ids_df = id_counts_df.join(
        ingested_ids_df.withColumn("known", lit(True)), "file_id", "left"
    )
    duplicate_ids_df = materialized(flagged_ids_df.filter("known OR count > 1"))
    if duplicate_ids_df.isEmpty():
        return batch_df
    batch_duplicates_df = batch_df.join(
        duplicate_ids_df.filter("known IS NULL"), "file_id", "left_semi"
    )
    return batch_df.join(duplicate_ids_df, "file_id", "left_anti").unionByName(
        keep_first(batch_duplicates_df, ["file_id"], ["file_id"])
    )


def build_manifest_rows(parsed_df: DataFrame) -> DataFrame:
    return file_inventory(parsed_df).selectExpr(
        "file_id",
        "table_name",
        "file_name",
        "status",
        "array_size(header) AS column_count",
        "record_count",
    )


def stream_ingest_files(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest each new file exactly once, quarantine unreadable files and return the full manifest."""
    lake = Lake(spark, lake_dir)
    files_df = stream_raw_files(spark, source_dir, files_per_batch)
    records_table = lake.raw_files.table("records", BY_TABLE)
    quarantine_table = lake.quarantine.table(RAW_FILES)
    manifest_table = lake.raw_files.table("manifest", BY_FILE_ID).created(
        build_manifest_rows(parse_files(files_df)).schema
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_files_df = parse_files(get_new_files(batch_df, manifest_table))
        is_unreadable = col("status") == UNREADABLE
        parsed_df = checkpoint_eagerly(
            new_files_df.withColumn("content", when(is_unreadable, col("content")))
        )
        run_concurrently(
            spark,
            lambda: records_table.append(file_records(parsed_df), tag=batch_id),
            lambda: quarantine_table.append(
                parsed_df.filter(is_unreadable).select(*batch_df.columns), tag=batch_id
            ),
        )
        # Update the manifest last, because this marks the files as ingested.
        manifest_table.append(build_manifest_rows(parsed_df), tag=batch_id)

    process_available(files_df, lake, "ingest_files", ingest_batch)
    return manifest_table.read()
