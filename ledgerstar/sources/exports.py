"""Read a folder of exported tables, each a Parquet or CSV file or a folder of such files."""

import logging
import re
from collections import defaultdict
from collections.abc import Sequence
from fnmatch import fnmatch
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from ledgerstar.errors import MissingTableError
from ledgerstar.functions.conversions import as_integer, as_time
from ledgerstar.functions.text import quoted
from ledgerstar.layouts import METADATA_COLUMNS, TABLE_PATTERN, get_layout
from ledgerstar.operators.ordering import with_row_number
from ledgerstar.parallel import run_concurrently
from ledgerstar.session import apply_job_settings
from ledgerstar.sources.folder import Folder
from ledgerstar.sources.formats import SOURCE_OPTIONS

log = logging.getLogger(__name__)

# Maximum number of bytes to read when looking for a CSV file's header record.
HEADER_BYTES = 64 << 10
_HEADER_PATTERN = re.compile(
    rb'(?:\xef\xbb\xbf)?+[\r\n]*+((?:"[^"]*+"|[^"\r\n]++)++)[\r\n]'
)

# Target partition sizes for under-partitioned tables: the small size up to the task limit, then the large size.
SMALL_PARTITION_BYTES = 128 << 10
SMALL_TASK_LIMIT = 16
LARGE_PARTITION_BYTES = 64 << 20


class TableSource(Protocol):
    """Interface for a source of named tables: an export folder, a database or a lake zone."""

    def names(self) -> list[str]: ...

    def read(self, name: str) -> DataFrame: ...


class ExportFolder:
    """Reader for the ``<name>.parquet`` and ``<name>.csv`` tables in a folder, keyed by lower-case name.

    ``tables`` selects tables by one or more names or glob patterns such as ``f_*``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: str | Sequence[str] = TABLE_PATTERN,
    ):
        apply_job_settings(spark)
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._patterns = [
            pattern.lower()
            for pattern in ([tables] if isinstance(tables, str) else tables)
        ]
        self._entries = {}
        self._folder = Folder(spark, self.path)
        for entry in self._folder.names():
            name, _, file_format = entry.lower().rpartition(".")
            if file_format in SOURCE_OPTIONS:
                self._entries[name] = (entry, file_format)

    def names(self) -> list[str]:
        """Return the selected table names. Excluded tables are logged and can still be read by name."""
        if excluded_tables := self.others():
            log.info(
                "not among %s in %s: %s",
                ", ".join(self._patterns),
                self.path,
                ", ".join(excluded_tables),
            )
        return sorted(self._entries.keys() - excluded_tables)

    def others(self) -> list[str]:
        """Return the table names excluded by the ``tables`` filter."""
        return sorted(
            name
            for name in self._entries
            if not any(name == p or fnmatch(name, p) for p in self._patterns)
        )

    def read(self, name: str) -> DataFrame:
        """Read a table without cleaning it. CSV columns are strings, null for files whose header lacks them."""
        return _union_by_name(self.parts(name))

    def parts(self, name: str) -> list[DataFrame]:
        """Return one DataFrame per group of files sharing a header, since Spark matches CSV columns by position."""
        entry, file_format = self._locate(name)
        path = f"{self.path}/{entry}"
        file_groups = (
            _group_files_by_header(self.spark, path)
            if file_format == "csv" and self._folder.is_folder(entry)
            else []
        )
        if len(file_groups) > 1:
            return [
                self.spark.read.load(paths, file_format, **SOURCE_OPTIONS[file_format])
                for paths in file_groups
            ]
        df = self.spark.read.load(path, file_format, **SOURCE_OPTIONS[file_format])
        return [_repartition_if_needed(df, self._folder.size(entry))]

    def stream(self, name: str, schema: str, files_per_batch: int) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files.

        A CSV file whose header doesn't match ``schema`` fails its micro-batch.
        """
        entry, file_format = self._locate(name)
        # The file stream source requires a directory or a glob; braces turn a single file into a glob.
        return self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, enforceSchema=False
        ).load(
            f"{self.path}/{{{entry}}}",
            file_format,
            schema,
            **SOURCE_OPTIONS[file_format],
        )

    def _locate(self, name: str) -> tuple[str, str]:
        if name not in self._entries:
            raise MissingTableError(name, self.path)
        return self._entries[name]


def _group_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    folder = Folder(spark, path)

    def read_header(name: str) -> bytes | str:
        header_match = not folder.is_folder(name) and _HEADER_PATTERN.match(
            folder.read_start(name, HEADER_BYTES)
        )
        return header_match[1] if header_match else name

    names = [name for name in folder.names() if not name.startswith(("_", "."))]
    if all(map(folder.is_folder, names)):
        return [[path]]
    paths_by_header = defaultdict(list)
    for name, header in zip(
        names, run_concurrently(spark, *(partial(read_header, name) for name in names))
    ):
        paths_by_header[header].append(f"{path}/{name}")
    return list(paths_by_header.values())


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    if len(dfs) > 1:
        dfs = [df.toDF(*(column.strip() for column in df.columns)) for df in dfs]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _repartition_if_needed(df: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition if the input has far fewer partitions than its size and the available cores warrant.

    An export is often a single file read by one task, and cleaning its strings costs much more than
    a shuffle. Tables with enough partitions, or with no ID column to recover row order, are unchanged.
    """
    partitions_by_size = max(
        min(size_bytes // SMALL_PARTITION_BYTES, SMALL_TASK_LIMIT),
        size_bytes // LARGE_PARTITION_BYTES,
    )
    num_partitions = min(
        partitions_by_size, df.sparkSession.sparkContext.defaultParallelism
    )
    id_columns = [column for column in ("row_no", "file_id") if column in df.columns]
    if (
        id_columns
        and num_partitions > 3
        and num_partitions > 2 * df.rdd.getNumPartitions()
    ):
        return df.repartition(num_partitions, *id_columns)
    return df


def read_raw(source: TableSource, name: str) -> DataFrame:
    """Read a file-based table and normalise its schema for cleaning, regardless of export format.

    Column names are trimmed and lower-cased. The layout's integer columns are cast to integers, and
    those later parsed as numbers or timestamps are cast to strings. ``row_no`` holds the export order.
    """
    dfs = (
        source.parts(name) if isinstance(source, ExportFolder) else [source.read(name)]
    )
    df, layout = _union_by_name(dfs), get_layout(name)
    normalised_columns = [column.strip().lower() for column in df.columns]
    if "row_no" not in normalised_columns:
        df, normalised_columns = _number_in_file_order(dfs, df.columns), [
            "row_no",
            *normalised_columns,
        ]
    if normalised_columns != df.columns:
        df = df.toDF(*normalised_columns)

    target_types = {
        **METADATA_COLUMNS,
        **layout.integers,
        **dict.fromkeys(layout.readings, "string"),
    }
    casts = {}
    for column, source_type in df.dtypes:
        if (target_type := target_types.get(column, source_type)) == source_type:
            continue
        if source_type != "string":
            casts[column] = col(quoted(column)).try_cast(target_type)
        else:
            casts[column] = (
                as_time(column)
                if target_type == "timestamp_ntz"
                else as_integer(column).try_cast(target_type)
            )
    return df.withColumns(casts) if casts else df


def _number_in_file_order(
    dfs: Sequence[DataFrame], columns: Sequence[str]
) -> DataFrame:
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    numbered_df = with_row_number(
        _union_by_name([df.withColumn("_place", sort_key) for df in dfs]),
        ["_place"],
        "row_no",
    )
    return numbered_df.select("row_no", *map(quoted, columns))
