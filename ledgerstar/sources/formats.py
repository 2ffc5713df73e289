"""Supported file formats and their read and write options."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# CSV for spreadsheets and loaders: byte order mark (BOM), minimal quoting, second-precision timestamps.
MARKED_CSV = "marked_csv"

# Multiline CSV isn't splittable, so one task reads each file. Cap the rows per file to bound the task size.
CSV_ROWS_PER_FILE = 100_000

# RFC 4180, with no trimming or type inference: only empty strings are read as null.
_CSV = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# External files may use LF or CRLF, so the reader auto-detects the line separator. In a file
# with CRLF line endings, Spark then also converts CRLF inside quoted values to LF.
SOURCE_OPTIONS = {"parquet": {}, "csv": _CSV}

# Lake files use a fixed line separator, which preserves carriage returns inside values.
LAKE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "csv": {**_CSV, "lineSep": "\n", "quoteAll": "false"},
    MARKED_CSV: {
        **_CSV,
        "lineSep": "\n",
        "quoteAll": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    },
}


def write_files(
    df: DataFrame, path: str, file_format: str, partition_by: str | None = None
) -> None:
    """Write ``df`` to a new folder in one of the ``LAKE_OPTIONS`` formats."""
    if file_format == MARKED_CSV:
        # Prefix the first column name with the BOM so that every output file starts with it.
        first_column, *other_columns = df.columns
        df = df.toDF(f"\ufeff{first_column}", *other_columns)
    options = LAKE_OPTIONS[file_format]
    if _spark_format(file_format) == "csv":
        options = {**options, "maxRecordsPerFile": CSV_ROWS_PER_FILE}
    if file_format == "csv" and len(set(df.columns) - {partition_by}) == 1:
        # In a single-column file, an unquoted null would be an empty line, which is skipped on read.
        options = {**options, "quoteAll": "true"}
    df.write.save(path, _spark_format(file_format), partitionBy=partition_by, **options)


def read_files(
    spark: SparkSession, paths: list[str], file_format: str, schema: StructType
) -> DataFrame:
    return spark.read.load(
        paths, _spark_format(file_format), schema, **LAKE_OPTIONS[file_format]
    )


def _spark_format(file_format: str) -> str:
    return "csv" if file_format == MARKED_CSV else file_format
