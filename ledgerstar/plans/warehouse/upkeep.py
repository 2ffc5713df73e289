"""Back up, compact and restore tables. Run these operations one at a time, with no concurrent writers on the lake."""

import json
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerstar.errors import IncompleteBackupError, MissingTableError
from ledgerstar.operators.columns import union_all
from ledgerstar.parallel import run_concurrently, map_collecting_errors
from ledgerstar.plans.etl.run import compute_monthly_control_totals
from ledgerstar.plans.incremental.facts import append_purchases, upsert_sales
from ledgerstar.plans.warehouse.load import load_purchases, load_sales
from ledgerstar.plans.warehouse.store import LakeWarehouse
from ledgerstar.plans.warehouse.targets import TARGETS
from ledgerstar.sources.erp import ErpSource
from ledgerstar.sources.folder import Folder
from ledgerstar.sources.lake import Lake, Table
from ledgerstar.sources.scratch import materialized

# Holds each table's row count. Written last, so it marks the backup as complete.
MANIFEST = "backup.json"

COMPACTION_SCHEMA = """table_name string, files_before bigint, bytes_before bigint, files_after bigint,
    bytes_after bigint, superseded_folders array<string>"""


def get_warehouse_tables(lake: Lake) -> dict[str, Table]:
    """Return all warehouse tables, keyed by ``schema.name``."""
    zones = {schema: lake.warehouse(schema) for schema in lake.warehouse_schemas()}
    return {
        f"{schema}.{name}": zone.table(name)
        for schema, zone in zones.items()
        for name in zone.names()
    }


def get_incremental_tables(lake: Lake) -> dict[str, Table]:
    """Return the tables in the warehouse and in all other zones that incremental and streaming loads write to."""
    zones = (
        lake.raw_files,
        lake.staging,
        lake.quarantine,
        lake.marts,
        lake.state,
        lake.reports,
    )
    tables = (zone.table(name) for zone in zones for name in zone.names())
    return get_warehouse_tables(lake) | {
        table.path.removeprefix(f"{lake.root}/"): table for table in tables
    }


def _get_matching_table(lake: Lake, qualified_name: str, source_table: Table) -> Table:
    schema, _, table_name = qualified_name.partition(".")
    return lake.warehouse(schema).table(table_name, source_table.stored_partitioning())


def back_up(lake: Lake, backups_dir: str) -> str:
    """Copy all warehouse tables into a new timestamped folder under ``backups_dir`` and return its path."""
    if not (tables := get_warehouse_tables(lake)):
        raise MissingTableError("*", f"{lake.root}/warehouse")
    backup = Lake(
        lake.spark,
        f"{backups_dir}/{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}",
    )

    def copy_table(name: str) -> int:
        table = tables[name]
        return (
            _get_matching_table(backup, name, table)
            .replace(table.read(), notes=table.notes)
            .count()
        )

    counts = run_concurrently(
        lake.spark, *(partial(copy_table, name) for name in tables)
    )
    Folder(lake.spark, backup.root).publish_text(
        MANIFEST, json.dumps(dict(zip(tables, counts)))
    )
    return backup.root


def restore(lake: Lake, backup_dir: str) -> None:
    """Restore every warehouse table from a backup, truncating any table that is not in the backup.

    Nothing is published until all tables are validated and copied. Facts are then published before
    their dimensions, so no fact references a removed dimension member during the restore.
    """
    spark = lake.spark
    folder = Folder(lake.spark, backup_dir)
    if not folder.has(MANIFEST):
        raise IncompleteBackupError(f"{backup_dir} holds no finished backup")
    expected_counts = json.loads(folder.read_text(MANIFEST))
    backup_tables = get_warehouse_tables(Lake(spark, backup_dir))
    actual_counts, _ = map_collecting_errors(
        spark, lambda name: backup_tables[name].read().count(), expected_counts
    )
    if mismatched := [
        name
        for name, count in expected_counts.items()
        if actual_counts.get(name) != count
    ]:
        raise IncompleteBackupError(
            f"the backup in {backup_dir} lacks rows of {', '.join(mismatched)}"
        )

    tables = get_warehouse_tables(lake) | {
        name: _get_matching_table(lake, name, backup_tables[name])
        for name in expected_counts
    }
    copy_tasks = (
        partial(
            tables[name].prepare,
            backup_tables[name].read(),
            notes=backup_tables[name].notes,
        )
        for name in expected_counts
    )
    prepared = dict(zip(expected_counts, run_concurrently(spark, *copy_tasks)))
    depths = {str(target): target.depth for target in TARGETS}
    for name in sorted(tables, key=lambda name: -depths.get(name, 0)):
        if name in prepared:
            tables[name].publish(prepared[name])
        else:
            tables[name].clear(tables[name].read().schema)


def compact(lake: Lake, tables: Mapping[str, Table] | None = None) -> DataFrame:
    """Compact ``tables`` (by default, those from ``get_incremental_tables``) and return the compaction report.

    Changes and appended folders are merged without altering any rows, and tables that are already
    compact are not rewritten. Superseded folders written by this run are deleted. Those from earlier
    runs are no longer read and are listed in the report for manual removal.
    """
    tables = get_incremental_tables(lake) if tables is None else tables

    def compact_table(name: str) -> tuple:
        size_before = tables[name].size()
        tables[name].compact()
        return name, *size_before, *tables[name].size(), tables[name].release()

    rows = run_concurrently(
        lake.spark, *(partial(compact_table, name) for name in tables)
    )
    return lake.reports.write_rows("compaction", rows, COMPACTION_SCHEMA)


def warehouse_upkeep(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    backups_dir: str | None = None,
) -> DataFrame:
    """Run a maintenance cycle (load and back up, update, compact, restore) and return control totals for each phase."""
    erp = ErpSource(spark, source_dir)
    lake = Lake(spark, lake_dir)
    phase_totals = []

    def record_control_totals(phase: str) -> None:
        totals = compute_monthly_control_totals(LakeWarehouse(lake)).drop(
            "article_count"
        )
        phase_totals.append(materialized(totals.select(lit(phase).alias("phase"), "*")))

    run_concurrently(
        spark, lambda: load_sales(erp, lake), lambda: load_purchases(erp, lake)
    )
    backup_dir = back_up(lake, backups_dir or f"{lake.root}/backups")
    record_control_totals("loaded")
    upsert_sales(erp, lake)
    append_purchases(erp, lake)
    record_control_totals("updated")
    compact(lake, get_warehouse_tables(lake))
    record_control_totals("compacted")
    restore(lake, backup_dir)
    record_control_totals("restored")
    return lake.reports.write("upkeep", union_all(phase_totals))
