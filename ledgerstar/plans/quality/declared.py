"""Validate any tables in the lake, including CSV files, against all rules of a user-defined model."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from ledgerstar.functions.text import quoted
from ledgerstar.operators.columns import union_all
from ledgerstar.operators.joins import lookup
from ledgerstar.parallel import map_collecting_errors
from ledgerstar.plans.quality.constraints import violates_type, find_orphans
from ledgerstar.plans.raw_files.records import field_of, stage_file_records
from ledgerstar.relational_model import (
    FILES_MODEL,
    Model,
    TableModel,
    parse_table_models,
)
from ledgerstar.sources.erp import ErpSource
from ledgerstar.sources.lake import Lake
from ledgerstar.sources.literals import create_literal_df

VIOLATION_SCHEMA = "file_id bigint, record_no bigint, column_name string, rule string, table_name string, value string"


class StagedTableResolver:
    """Resolve a model's table names to staged tables, checking raw files first and then exported tables."""

    def __init__(self, erp: ErpSource, lake: Lake, table_names: Sequence[str]):
        self._records, inventory_df = stage_file_records(
            erp.folder.path, lake, "declared_model_files", table_names
        )
        readable_tables_df = (
            inventory_df.filter("header IS NOT NULL").select("table_name").distinct()
        )
        self._of_files = {name for (name,) in readable_tables_df.collect()}
        unresolved_names = [name for name in table_names if name not in self._of_files]
        self._exported, self.absent = map_collecting_errors(
            erp.spark, lambda name: erp.staged(name.lower()), unresolved_names
        )

    def texts(self, table_name: str, columns: Sequence[str]) -> DataFrame:
        """Select ``file_id``, ``record_no`` and ``columns``, the latter as strings aliased ``c0``, ``c1``, etc.

        Missing columns are null. Exported tables have a null ``file_id`` and use ``row_no`` as ``record_no``.
        """
        if table_name in self._of_files:
            df, id_columns = self._records.filter(col("table_name") == table_name), [
                "file_id",
                "record_no",
            ]
            values = map(field_of, columns)
        else:
            df, id_columns = self._exported[table_name], [
                expr("bigint(NULL) AS file_id"),
                expr("row_no AS record_no"),
            ]
            values = (
                col(quoted(column)) if column.lower() in df.columns else lit(None)
                for column in columns
            )
        return df.select(
            *id_columns,
            *(
                value.cast("string").alias(f"c{index}")
                for index, value in enumerate(values)
            ),
        )


def _iter_rules(table: TableModel) -> Iterator[tuple[str, str]]:
    yield from ((column, "required") for column in table.not_null)
    yield from (
        (column, "length" if isinstance(declared_type, int) else "type")
        for column, declared_type in table.types.items()
    )
    yield from ((column, "reference") for column in table.references)
    if table.key:
        yield ",".join(table.key), "repeated_key"


def _find_duplicate_rows(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    keyed_df = df.dropna(subset=key_columns).select(
        *key_columns, struct("file_id", "record_no").alias("place")
    )
    duplicate_keys_df = (
        keyed_df.groupBy(*key_columns)
        .agg(F.min("place").alias("first"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        lookup(keyed_df, duplicate_keys_df, key_columns, "inner")
        .filter("place != first")
        .select("place.*")
    )


def _iter_violations(
    resolver: StagedTableResolver, table_name: str, table: TableModel
) -> Iterator[DataFrame]:
    df = resolver.texts(table_name, table.columns)
    aliases = {column: f"c{index}" for index, column in enumerate(table.columns)}

    def build_violation(column: str, rule: str) -> Column:
        value = (
            lit(None).cast("string") if rule == "repeated_key" else col(aliases[column])
        )
        labels = (
            lit(column).alias("column_name"),
            lit(rule).alias("rule"),
            lit(table_name).alias("table_name"),
        )
        return struct("file_id", "record_no", *labels, value.alias("value")).alias(
            "violation"
        )

    row_level_checks = []
    for column, rule in _iter_rules(table):
        if rule == "required":
            row_level_checks.append(
                when(isnull(aliases[column]), build_violation(column, rule))
            )
        elif rule in ("length", "type"):
            row_level_checks.append(
                when(
                    violates_type(aliases[column], table.types[column]),
                    build_violation(column, rule),
                )
            )
        elif rule == "repeated_key":
            yield _find_duplicate_rows(
                df, [aliases[key_column] for key_column in table.key]
            ).select(build_violation(column, rule))
        elif (parent_ref := table.parent_of(column))[0] not in resolver.absent:
            parent_keys_df = resolver.texts(
                parent_ref[0], parent_ref[1:]
            ).withColumnRenamed("c0", aliases[column])
            yield find_orphans(df, parent_keys_df, aliases[column]).select(
                build_violation(column, rule)
            )
    if row_level_checks:
        yield df.select(explode(array(*row_level_checks)).alias("violation")).filter(
            "violation IS NOT NULL"
        )


def check_declared_model(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    model: Model = FILES_MODEL,
) -> DataFrame:
    """List every record that violates a rule in ``model``, and write the violations and per-rule counts.

    Values are compared as exact strings, and nulls violate only ``required``. Rules whose table or parent
    table is missing are skipped: their count is null, and the ``absent_tables`` report gives the reason.
    """
    lake = Lake(spark, lake_dir)
    table_models = parse_table_models(model)
    parent_tables = [
        table.parent_of(column)[0]
        for table in table_models.values()
        for column in table.references
    ]
    resolver = StagedTableResolver(
        ErpSource(spark, source_dir),
        lake,
        list(dict.fromkeys([*table_models, *parent_tables])),
    )
    missing_tables = [(name, str(error)) for name, error in resolver.absent.items()]
    lake.reports.write_rows(
        "absent_tables", missing_tables, "table_name string, error string"
    )

    violation_dfs = [create_literal_df(spark, [], VIOLATION_SCHEMA)]
    rules = []
    for name, table in table_models.items():
        if name not in resolver.absent:
            violation_dfs += [
                df.select("violation.*")
                for df in _iter_violations(resolver, name, table)
            ]
        for column, rule in _iter_rules(table):
            required_tables = (
                {name, table.parent_of(column)[0]} if rule == "reference" else {name}
            )
            rules.append(
                (name, column, rule, required_tables.isdisjoint(resolver.absent))
            )
    violations_df = lake.reports.write("model_violations", union_all(violation_dfs))

    rule_key = ["table_name", "column_name", "rule"]
    rules_df = create_literal_df(
        spark,
        rules,
        "table_name string, column_name string, rule string, checked boolean",
    )
    counts_df = rules_df.join(
        violations_df.groupBy(*rule_key).count(), rule_key, "left"
    )
    counts_df = counts_df.selectExpr(
        *rule_key, "IF(checked, coalesce(count, 0), NULL) AS violations"
    )
    lake.reports.write("model_rules", counts_df)
    return violations_df
