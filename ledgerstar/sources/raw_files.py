"""Read raw ERP export files, one row per file: ``file_id``, ``table_name``, ``file_name``, ``content``.

The source is either the ``raw_files.parquet`` table or individual files in a ``raw_files`` directory.
In the latter case, the table name comes from the subdirectory, falling back to the file name. Each file
is loaded into a single row, so tables over a few hundred megabytes should be split into several files.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.layouts import RAW_FILES
from ledgerstar.sources.exports import ExportFolder
from ledgerstar.sources.folder import Folder

SCHEMA = "file_id bigint, table_name string, file_name string, content string"

_BINARY_FILE_OPTIONS = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
    "recursiveFileLookup": "true",
}


def _decode_binary_files(files_df: DataFrame) -> DataFrame:
    """Convert ``binaryFile`` rows to ``SCHEMA``. Content that isn't valid UTF-8 becomes null."""
    path_parts_expr = f"split(url_decode(replace(substring_index(path, '/{RAW_FILES}/', -1), '+', '%2B')), '/') AS parts"
    return files_df.selectExpr(path_parts_expr, "content").selectExpr(
        "xxhash64(parts) AS file_id",
        "IF(size(parts) > 1, parts[0], substring_index(parts[0], '.', 1)) AS table_name",
        "element_at(parts, -1) AS file_name",
        "try_validate_utf8(content) AS content",
    )


def read_raw_files(spark: SparkSession, source_dir: str) -> DataFrame:
    if Folder(spark, source_dir).has(RAW_FILES):
        return _decode_binary_files(
            spark.read.load(f"{source_dir}/{RAW_FILES}", **_BINARY_FILE_OPTIONS)
        )
    return ExportFolder(spark, source_dir).read(RAW_FILES)


def stream_raw_files(
    spark: SparkSession, source_dir: str, files_per_batch: int
) -> DataFrame:
    if Folder(spark, source_dir).has(RAW_FILES):
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return _decode_binary_files(
            reader.load(f"{source_dir}/{RAW_FILES}", **_BINARY_FILE_OPTIONS)
        )
    return ExportFolder(spark, source_dir).stream(RAW_FILES, SCHEMA, files_per_batch)
