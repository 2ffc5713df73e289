"""Load normalised tables, enforcing all model constraints and quarantining the rows that violate them."""

from collections.abc import Mapping
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, struct, when

from ledgerstar.functions.conversions import CONVERTERS
from ledgerstar.functions.text import quoted
from ledgerstar.operators.columns import union_all
from ledgerstar.operators.joins import lookup
from ledgerstar.parallel import run_concurrently
from ledgerstar.plans.quality.constraints import violates_type, concat_key
from ledgerstar.relational_model import ERP_MODEL, Model, TableModel, parse_table_models
from ledgerstar.sources.erp import ErpSource
from ledgerstar.sources.lake import Lake, Table
from ledgerstar.sources.scratch import materialized

SCHEMA = "relational"
LOADED = "loaded"


def _tables(lake: Lake, name: str) -> tuple[Table, Table]:
    """Return the warehouse table for loaded rows and the quarantine table for rejected rows."""
    return lake.warehouse(SCHEMA).table(name), lake.quarantine.table(f"{SCHEMA}_{name}")


def _get_first_violation(**checks: Mapping[str, Column]) -> Column:
    """Return the ``outcome`` and ``column_name`` of the first violation, or null if there is none.

    Checks take precedence in argument order, then by column name.
    """
    violations = (
        when(
            condition,
            struct(lit(outcome).alias("outcome"), lit(column).alias("column_name")),
        )
        for outcome, conditions in checks.items()
        for column, condition in sorted(conditions.items())
    )
    return coalesce(
        *violations, lit(None).cast("struct<outcome: string, column_name: string>")
    )


def _get_parent_keys(lake: Lake, parent: str, column: str) -> DataFrame:
    """Return each ``key_value`` in the parent's loaded and rejected rows, and whether any row with it was loaded."""
    loaded, rejected = (
        table.read().select(concat_key([column])) for table in _tables(lake, parent)
    )
    all_keys = loaded.withColumn("loaded", lit(True)).union(
        rejected.withColumn("loaded", lit(False))
    )
    return all_keys.groupBy("key_value").agg(F.max("loaded").alias("loaded"))


def find_rejected_rows(staged: DataFrame, table: TableModel, lake: Lake) -> DataFrame:
    """Return ``row_no``, ``outcome`` and ``column_name`` for rows that violate a constraint. Only keys are shuffled."""
    value_violation = _get_first_violation(
        missing_value={column: isnull(quoted(column)) for column in table.not_null},
        bad_value={
            column: violates_type(column, dtype)
            for column, dtype in table.types.items()
            if column in staged.columns
        },
    )
    fk_aliases = {
        column: f"link{index}" for index, column in enumerate(table.references)
    }
    rows = staged.select(
        "row_no",
        struct(*map(quoted, table.key or ["row_no"])).alias("key"),
        value_violation.alias("fault"),
        *(concat_key([column]).alias(alias) for column, alias in fk_aliases.items()),
    )
    for column, alias in fk_aliases.items():
        rows = lookup(
            rows,
            _get_parent_keys(lake, *table.parent_of(column)).toDF(
                alias, f"{alias}_loaded"
            ),
            [alias],
        )
    fk_violation = _get_first_violation(
        orphan={
            column: expr(f"{alias} IS NOT NULL AND {alias}_loaded IS NULL")
            for column, alias in fk_aliases.items()
        },
        parent_rejected={
            column: ~col(f"{alias}_loaded") for column, alias in fk_aliases.items()
        },
    )
    rows = materialized(
        rows.select("row_no", "key", coalesce("fault", fk_violation).alias("fault"))
    )

    valid_rows = rows.filter("fault IS NULL")
    key_counts = valid_rows.groupBy("key").agg(
        F.min("row_no").alias("first"), count("*").alias("copies")
    )
    duplicate_keys = key_counts.filter("copies > 1")
    duplicate_rows = lookup(valid_rows, duplicate_keys, ["key"], "inner").filter(
        "row_no > first"
    )
    duplicate_outcomes = duplicate_rows.select(
        "row_no", lit("duplicate"), lit(",".join(table.key))
    )
    return (
        rows.filter("fault IS NOT NULL")
        .select("row_no", "fault.*")
        .union(duplicate_outcomes)
    )


def _load_table(erp: ErpSource, lake: Lake, name: str, table: TableModel) -> None:
    staged = erp.staged(name)
    rejected = materialized(find_rejected_rows(staged, table, lake))
    casts = {
        column: dtype
        for column, dtype in table.types.items()
        if dtype in CONVERTERS and column in staged.columns
    }
    typed = staged.withColumns(
        {column: CONVERTERS[dtype](column) for column, dtype in casts.items()}
    )
    target_table, quarantine_table = _tables(lake, name)
    run_concurrently(
        lake.spark,
        lambda: target_table.replace(typed.join(rejected, "row_no", "left_anti")),
        lambda: quarantine_table.replace(staged.join(rejected, "row_no")),
    )


def _read_load_outcomes(lake: Lake, name: str, table: TableModel) -> DataFrame:
    loaded, rejected = (lake_table.read() for lake_table in _tables(lake, name))
    id_columns = (
        lit(name).alias("table_name"),
        "row_no",
        concat_key(table.key or ["row_no"]),
    )
    return rejected.select(*id_columns, "outcome", "column_name").union(
        loaded.select(*id_columns, lit(LOADED), lit(None))
    )


def load_relational_model(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    model: Model = ERP_MODEL,
) -> DataFrame:
    """Load a model's staged tables in dependency order, enforcing its constraints, and return each row's outcome.

    A row is rejected for a missing value, an invalid value, a missing or rejected parent, or a
    duplicate key, whichever applies first. Deduplication ignores rejected rows, so the first valid
    row for each key is loaded.
    """
    erp = ErpSource(spark, source_dir)
    lake = Lake(spark, lake_dir)
    tables = parse_table_models(model)
    sorter = TopologicalSorter(
        {
            name: {t.parent_of(column)[0] for column in t.references}
            for name, t in tables.items()
        }
    )
    sorter.prepare()
    while sorter.is_active():
        ready = sorter.get_ready()
        run_concurrently(
            spark,
            *(
                partial(_load_table, erp, lake, name, tables.get(name, TableModel()))
                for name in ready
            ),
        )
        sorter.done(*ready)
    outcomes = union_all(
        _read_load_outcomes(lake, name, table) for name, table in tables.items()
    )
    counts = outcomes.groupBy("table_name", "outcome").agg(
        count("*").alias("row_count")
    )
    lake.reports.write("relational_load", counts)
    return outcomes
