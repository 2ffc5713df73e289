"""Data lake storage: versioned tables organized into zones.

Spark's overwrite mode deletes the existing data before writing, so a failure loses both old and new
data. Here each write goes to a new directory and is then committed with a small JSON manifest listing
the table's directories. Readers use the latest manifest, so partial writes are never visible, a failed
write leaves the previous version readable, and no run deletes another run's files. Each table supports
only one writer at a time.

Small upserts are stored as *change files* alongside the base data, so their cost scales with the size
of the update. They are merged on read until ``Table.compact`` rewrites them into the base data.
"""

import json
import logging
import math
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, lit, pmod, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from ledgerstar.errors import MissingTableError
from ledgerstar.functions.text import quoted
from ledgerstar.operators.dedupe import keep_first
from ledgerstar.operators.sieve import split_by_bloom_filter
from ledgerstar.session import apply_job_settings
from ledgerstar.sources.folder import Folder
from ledgerstar.sources.formats import read_files, write_files
from ledgerstar.sources.literals import create_literal_df
from ledgerstar.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

COMPACTED_FILE_BYTES = 128 << 20

_AGE_COLUMN = "lake_age"
_PARTITION_COLUMN = "lake_partition"
_SALT_COLUMN = "lake_salt"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """Partition spec that lets jobs read or overwrite a subset of a table.

    ``by`` is a low-cardinality SQL expression over the table's columns. Use ``rebalance`` when input
    rows are scattered across many partitions: it evens out file sizes at the cost of a shuffle, in
    which Spark splits skewed partitions. ``salt`` is an expression with a few distinct values that
    spreads even a normal-sized partition across several write tasks.
    """

    by: str
    rebalance: bool = False
    salt: str = "0"

    def label(self) -> Column:
        return expr(
            f"coalesce(nullif(CAST({self.by} AS string), ''), '{_NULL_PARTITION}')"
        )

    def touched_by(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return [
            partition for (partition,) in df.select(self.label()).distinct().collect()
        ]


@dataclass(frozen=True)
class _Version:
    """Manifest for one table version.

    ``folders`` and ``changes`` map partition values to paths. A change overrides the row with the same ``key``.
    """

    format: str
    schema: dict
    folders: dict[str, list[str]]
    tag: int | None
    changes: dict[str, list[str]] = field(default_factory=dict)
    key: Sequence[str] = ()
    partitioned_by: str | None = None
    notes: Mapping[str, int] = field(default_factory=dict)
    same_rows_as: int | None = None


def _list_partition_paths(
    partition_paths: Mapping[str, list[str]], partitions: Collection[str] | None = None
) -> list[str]:
    return [
        path
        for partition in (partition_paths if partitions is None else partitions)
        for path in partition_paths.get(partition, ())
    ]


def _merge_partition_paths(
    partition_paths: Mapping[str, list[str]],
    dropped: Collection[str],
    added: Mapping[str, str],
) -> dict:
    retained = {
        partition: paths
        for partition, paths in partition_paths.items()
        if partition not in dropped
    }
    return retained | {
        partition: [*retained.get(partition, ()), path]
        for partition, path in added.items()
    }


class Table:
    """A versioned table in the lake.

    A write may include an idempotency ``tag``, such as a batch ID. Repeating the latest write with
    the same tag is a no-op, so an interrupted step is safe to retry. ``notes`` is table metadata that
    carries over until a later write replaces it.
    """

    def __init__(self, zone: "Zone", name: str, partitioning: Partitioning | None):
        self.spark = zone.spark
        self.name = name
        self.path = f"{zone.path}/{name}"
        self.partitioning = partitioning
        self._zone = zone
        self._versions = Folder(zone.spark, f"{self.path}/_versions")
        self._latest = max(
            (
                int(entry[:-5])
                for entry in self._versions.names()
                if entry.endswith(".json")
            ),
            default=0,
        )

    @property
    def version(self) -> int:
        """The latest committed version number, or 0 if there are no commits."""
        while self._versions.has(f"{self._latest + 1:08d}.json"):
            self._latest += 1
        return self._latest

    @property
    def revision(self) -> int:
        """The latest version that changed data, ignoring compactions."""
        return self.version and (self._current().same_rows_as or self.version)

    @property
    def tag(self) -> int | None:
        return self._current().tag if self.exists() else None

    @property
    def notes(self) -> Mapping[str, int]:
        return self._current().notes if self.exists() else {}

    def exists(self) -> bool:
        return self.version > 0

    def folders(self) -> list[str]:
        """Return the current data directories. Compact the table before reading them with external tools."""
        return [f"{self.path}/{path}" for path in self._in_use()]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes don't affect the result."""
        manifest = self._current()
        base_df = self._load(
            _list_partition_paths(manifest.folders, partitions),
            manifest.format,
            StructType.fromJson(manifest.schema),
        )
        if not (change_paths := _list_partition_paths(manifest.changes, partitions)):
            return base_df
        key_columns = list(manifest.key)
        columns = list(map(quoted, base_df.columns))
        changes_df = self._load(
            change_paths,
            manifest.format,
            StructType.fromJson(manifest.schema).add(_AGE_COLUMN, "integer"),
        )
        candidates_df, unmatched_df = split_by_bloom_filter(
            base_df, changes_df, key_columns
        )
        unchanged_df = unmatched_df.union(
            candidates_df.join(
                changes_df.select(*key_columns), key_columns, "left_anti"
            ).selectExpr(*columns)
        )
        return unchanged_df.union(
            keep_first(changes_df, key_columns, [_AGE_COLUMN]).selectExpr(*columns)
        )

    def partitions_of(self, df: DataFrame) -> list[str] | None:
        """Return the partition values in ``df``, or None (the whole table) if the table is unpartitioned."""
        return self.partitioning.touched_by(df) if self.partitioning else None

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        tag: int | None = None,
        file_format: str = "parquet",
        notes: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Overwrite the table, or only ``partitions``, with ``df`` and return the stored table."""
        if tag is None or tag != self.tag:
            self.publish(self.prepare(df, partitions, tag, file_format, notes))
        return self.read()

    def prepare(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        tag: int | None = None,
        file_format: str = "parquet",
        notes: Mapping[str, int] | None = None,
    ) -> _Version:
        """Write the data files for a ``replace`` without committing. Pass the result to ``publish`` to commit."""
        manifest = (
            self._current() if self.exists() else _Version(file_format, {}, {}, None)
        )
        replaced_partitions = (
            {*manifest.folders, *manifest.changes}
            if partitions is None
            else set(partitions)
        )
        return _Version(
            file_format,
            df.schema.toNullable().jsonValue(),
            _merge_partition_paths(
                manifest.folders,
                replaced_partitions,
                self._write(df, file_format, self.partitioning),
            ),
            tag,
            _merge_partition_paths(manifest.changes, replaced_partitions, {}),
            manifest.key,
            self.partitioning and self.partitioning.by,
            manifest.notes if notes is None else notes,
        )

    def publish(self, manifest: _Version) -> None:
        self._versions.publish_text(
            f"{self.version + 1:08d}.json", json.dumps(asdict(manifest))
        )

    def append(
        self,
        df: DataFrame,
        tag: int | None = None,
        notes: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Append ``df``, creating the table if needed, and return the stored table."""
        return self.replace(df, partitions=(), tag=tag, notes=notes)

    def amend(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        notes: Mapping[str, int] | None = None,
    ) -> None:
        """Upsert ``df`` on ``key_columns`` without reading or rewriting existing data.

        ``df`` must have all of the table's columns. The key must be unique, non-null and determine the partition.
        """
        if not self.exists():
            self.publish(self.prepare(df, notes=notes))
            return
        manifest = self._current()
        written_paths = self._write(
            df.withColumn(_AGE_COLUMN, lit(-self.version)),
            manifest.format,
            self.partitioning,
        )
        change_paths = _merge_partition_paths(manifest.changes, (), written_paths)
        notes = manifest.notes if notes is None else notes
        self.publish(
            replace(
                manifest,
                changes=change_paths,
                key=key_columns,
                tag=None,
                notes=notes,
                same_rows_as=None,
            )
        )

    def clear(self, schema: StructType) -> DataFrame:
        """Truncate the table without writing any data files."""
        self.publish(_Version("parquet", schema.toNullable().jsonValue(), {}, None))
        return self.read()

    def created(self, schema: StructType) -> "Table":
        """Create an empty table if it doesn't exist, and return ``self``."""
        if not self.exists():
            self.clear(schema)
        return self

    def stored_partitioning(self) -> Partitioning | None:
        """Return the partition spec recorded in the latest manifest."""
        partition_expr = self._current().partitioned_by
        return Partitioning(partition_expr) if partition_expr else None

    def size(self, partitions: Collection[str] | None = None) -> tuple[int, int]:
        """Return the file count and size in bytes of the table or the given partitions."""
        folder = Folder(self.spark, self.path)
        paths = self._in_use(partitions)
        return sum(map(folder.count_files, paths)), sum(map(folder.size, paths))

    def compact(self) -> None:
        """Compact each partition that has change files or multiple directories, without increasing its file count."""
        manifest = self._current()
        partitioning = self.stored_partitioning()
        partitions = {
            *manifest.changes,
            *(
                partition
                for partition, paths in manifest.folders.items()
                if len(paths) > 1
            ),
        }
        if not partitions:
            return
        sizes = {partition: self.size([partition]) for partition in partitions}
        file_counts = {
            partition: max(min(count, math.ceil(size / COMPACTED_FILE_BYTES)), 1)
            for partition, (count, size) in sizes.items()
        }
        df = self.read(partitions)
        if partitioning:
            num_files = from_json(lit(json.dumps(file_counts)), "map<string, int>")[
                partitioning.label()
            ]
            salt = pmod(xxhash64(*(manifest.key or [to_json(struct("*"))])), num_files)
            df = df.withColumn(_SALT_COLUMN, salt).repartition(
                sum(file_counts.values()), partitioning.label(), _SALT_COLUMN
            )
        else:
            df = df.repartition(sum(file_counts.values()))
        partition_paths = _merge_partition_paths(
            manifest.folders,
            partitions,
            self._write(df.drop(_SALT_COLUMN), manifest.format, partitioning),
        )
        self.publish(
            replace(
                manifest,
                folders=partition_paths,
                changes={},
                same_rows_as=self.revision,
            )
        )

    def release(self) -> list[str]:
        """Vacuum unreferenced directories written by this run, and return those left by other runs.

        This invalidates DataFrames read from earlier versions of the table.
        """
        folder = Folder(self.spark, self.path)
        active_paths = set(self._in_use())
        skipped_paths = []
        active_dirs = {path.partition("/")[0] for path in active_paths}
        for name in sorted(set(folder.names()) - active_paths - {"_versions"}):
            candidate_paths = (
                self._partition_folders(name).values()
                if name in active_dirs
                else [name]
            )
            for path in sorted(set(candidate_paths) - active_paths):
                if f"{self.path}/{name}" in self._zone.written:
                    folder.remove(path)
                else:
                    skipped_paths.append(f"{self.path}/{path}")
        return skipped_paths

    def _current(self) -> _Version:
        if not (version := self.version):
            raise MissingTableError(self.name, self._zone.path)
        return _Version(**json.loads(self._versions.read_text(f"{version:08d}.json")))

    def _in_use(self, partitions: Collection[str] | None = None) -> list[str]:
        manifest = self._current()
        return _list_partition_paths(
            manifest.folders, partitions
        ) + _list_partition_paths(manifest.changes, partitions)

    def _load(
        self, paths: list[str], file_format: str, schema: StructType
    ) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return read_files(
            self.spark, [f"{self.path}/{path}" for path in paths], file_format, schema
        )

    def _write(
        self, df: DataFrame, file_format: str, partitioning: Partitioning | None
    ) -> dict[str, str]:
        """Write ``df`` to a new directory and return the relative path of each partition."""
        dir_name = uuid.uuid4().hex
        path = f"{self.path}/{dir_name}"
        self._zone.written.add(path)
        if partitioning is None:
            write_files(df, path, file_format)
            return {_NULL_PARTITION: dir_name}
        df = df.withColumn(_PARTITION_COLUMN, partitioning.label())
        if partitioning.rebalance:
            df = df.withColumn(_SALT_COLUMN, expr(partitioning.salt))
            df = df.hint("rebalance", _PARTITION_COLUMN, _SALT_COLUMN).drop(
                _SALT_COLUMN
            )
        write_files(df, path, file_format, _PARTITION_COLUMN)
        return self._partition_folders(dir_name)

    def _partition_folders(self, dir_name: str) -> dict[str, str]:
        names = [
            name
            for name in Folder(self.spark, f"{self.path}/{dir_name}").names()
            if name.startswith(_PARTITION_COLUMN)
        ]
        return {unquote(name.partition("=")[2]): f"{dir_name}/{name}" for name in names}


class Zone:
    """A directory of tables in one layer of the lake. ``written`` tracks the directories created by this run."""

    def __init__(self, spark: SparkSession, path: str, written_paths: set[str]):
        self.spark = spark
        self.path = path
        self.written = written_paths

    def table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        return Table(self, name, partitioning)

    def names(self) -> list[str]:
        return [
            name
            for name in Folder(self.spark, self.path).names()
            if self.table(name).exists()
        ]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return its stored contents."""
        return self.table(name).replace(df)

    def write_rows(self, name: str, rows: Sequence[Sequence], schema: str) -> DataFrame:
        """Overwrite a table with a small list of metadata rows, such as run results."""
        df = create_literal_df(self.spark, rows, schema)
        return (
            self.write(name, df.coalesce(1))
            if rows
            else self.table(name).clear(df.schema)
        )


class Lake:
    """All zones under one root path, which defaults to a new path in the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        apply_job_settings(spark)
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "lake")
        self._written: set[str] = set()
        self.raw = self._zone("raw/tables")
        self.raw_files = self._zone("raw/files")
        self.staging = self._zone("staging")
        self.quarantine = self._zone("quarantine")
        self.wide = self._zone("wide")
        self.marts = self._zone("marts")
        self.state = self._zone("state")
        self.reports = self._zone("reports")

    def star(self, schema: str) -> Zone:
        """Return the zone with the ``ventes`` or ``achats`` dimensions and facts from the latest transformation."""
        return self._zone(f"stars/{schema}")

    def warehouse(self, schema: str) -> Zone:
        """Return the zone with the loaded ``ventes`` or ``achats`` tables, whose IDs are stable across loads."""
        return self._zone(f"warehouse/{schema}")

    def warehouse_schemas(self) -> list[str]:
        return Folder(self.spark, f"{self.root}/warehouse").names()

    def exports(self, zone: str) -> Zone:
        """Return the zone with copies of the tables in ``zone`` for external consumers."""
        return self._zone(f"exports/{zone}")

    def side_lake(self, name: str) -> "Lake":
        """Return an isolated nested lake for jobs that must not overwrite this lake's tables."""
        return Lake(self.spark, f"{self.root}/{name}")

    def record_counts(self, step: str, **counts: int) -> None:
        """Log a step's counters and persist them for ``Lake.counts``, without triggering a Spark job."""
        log.info("%s: %s", step, counts)
        now = datetime.now(UTC).isoformat()
        lines = (
            json.dumps({"step": step, "counter": name, "value": value, "at": now})
            for name, value in counts.items()
        )
        Folder(self.spark, f"{self.reports.path}/counts").publish_text(
            f"{uuid.uuid4().hex}.json", "\n".join(lines)
        )

    def counts(self) -> DataFrame:
        """Return the counters recorded by all runs, one row per step execution and counter."""
        schema = "step string, counter string, value bigint, at timestamp"
        return self.spark.read.json(f"{self.reports.path}/counts", schema)

    def _zone(self, name: str) -> Zone:
        return Zone(self.spark, f"{self.root}/{name}", self._written)
