"""Validate the staged tables against a relational model, with one job per constraint type."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    struct,
    when,
)

from ledgerstar.functions.conversions import CONVERTERS
from ledgerstar.functions.text import quoted
from ledgerstar.operators.columns import union_all
from ledgerstar.operators.joins import lookup
from ledgerstar.relational_model import ERP_MODEL, Model, parse_table_models
from ledgerstar.sources.erp import ErpSource


def _with_table_name(table: str, violations_df: DataFrame) -> DataFrame:
    return violations_df.select(lit(table).alias("table_name"), "*")


def concat_key(key_columns: Sequence[str]) -> Column:
    """Concatenate the key columns with commas, returning null if any of them is null."""
    return expr(
        " || ',' || ".join(
            f"CAST({quoted(column)} AS string)" for column in key_columns
        )
    ).alias("key_value")


def find_key_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return null or duplicate keys, each with its row count and first row number."""
    key_counts_df = df.groupBy(*map(quoted, key_columns)).agg(
        count("*").alias("row_count"), F.min("row_no").alias("first_row_no")
    )
    return key_counts_df.filter(
        concat_key(key_columns).isNull() | (col("row_count") > 1)
    ).select(
        concat_key(key_columns),
        lit(",".join(key_columns)).alias("column_name"),
        when(concat_key(key_columns).isNull(), "null_key")
        .otherwise("repeated")
        .alias("problem"),
        "row_count",
        "first_row_no",
    )


def check_primary_keys(
    spark: SparkSession, source_dir: str, model: Model = ERP_MODEL
) -> DataFrame:
    """List primary key violations. Duplicate keys also cause join fan-out in the wide sales table."""
    erp = ErpSource(spark, source_dir)
    table_models = parse_table_models(model).items()
    return union_all(
        _with_table_name(name, find_key_violations(erp.staged(name), table.key))
        for name, table in table_models
        if table.key
    )


def find_orphans(child_df: DataFrame, parent_df: DataFrame, join_key: str) -> DataFrame:
    """Return child rows whose non-null ``join_key`` has no match in the parent table."""
    return lookup(
        child_df.filter(col(join_key).isNotNull()),
        parent_df.select(join_key).distinct(),
        [join_key],
        "left_anti",
    )


def check_foreign_keys(
    spark: SparkSession, source_dir: str, model: Model = ERP_MODEL
) -> DataFrame:
    """List staged rows whose foreign keys have no parent row. Key values must match exactly."""
    erp = ErpSource(spark, source_dir)

    def select_key_values(df: DataFrame, column: str) -> DataFrame:
        return df.select("row_no", concat_key([column]))

    def find_violations(
        child_table: str, foreign_key: str, parent_table: str, parent_key: str
    ) -> DataFrame:
        orphans_df = find_orphans(
            select_key_values(erp.staged(child_table), foreign_key),
            select_key_values(erp.staged(parent_table), parent_key),
            "key_value",
        )
        labels = lit(foreign_key).alias("column_name"), lit(parent_table).alias(
            "parent_table"
        )
        return orphans_df.select("row_no", *labels, "key_value")

    return union_all(
        _with_table_name(name, find_violations(name, column, *table.parent_of(column)))
        for name, table in parse_table_models(model).items()
        for column in table.references
    )


def find_null_violations(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return the ``row_no`` and column name of each null in a required column."""
    null_column_names = array(
        *(when(col(quoted(column)).isNull(), column) for column in required_columns)
    )
    incomplete_df = df.filter(
        " OR ".join(f"{quoted(column)} IS NULL" for column in required_columns)
    )
    return incomplete_df.select(
        "row_no", explode(array_compact(null_column_names)).alias("column_name")
    )


def check_required_values(
    spark: SparkSession, source_dir: str, model: Model = ERP_MODEL
) -> DataFrame:
    """List staged rows that violate a NOT NULL constraint in the relational model."""
    erp = ErpSource(spark, source_dir)
    required_by_table = {
        name: table.not_null for name, table in parse_table_models(model).items()
    }
    return union_all(
        _with_table_name(name, find_null_violations(erp.staged(name), columns))
        for name, columns in required_by_table.items()
        if columns
    )


def violates_type(column: str, declared_type: int | str) -> Column:
    """Return whether a non-null string exceeds its declared length or cannot be parsed as its declared type."""
    if isinstance(declared_type, int):
        return length(quoted(column)) > declared_type
    return col(quoted(column)).isNotNull() & CONVERTERS[declared_type](column).isNull()


def find_type_violations(df: DataFrame, types: Mapping[str, int | str]) -> DataFrame:
    """Return the ``row_no``, column name and untruncated value of each type or length violation."""

    def build_violation(column: str, declared_type: int | str) -> Column:
        rule = lit(
            f"length_{declared_type}"
            if isinstance(declared_type, int)
            else declared_type
        ).alias("rule")
        value = col(quoted(column)).cast("string").alias("value")
        return when(
            violates_type(column, declared_type),
            struct(lit(column).alias("column_name"), rule, value),
        )

    checks = array(
        *(
            build_violation(column, declared_type)
            for column, declared_type in types.items()
            if column in df.columns
        )
    )
    violations_df = df.select("row_no", explode(checks).alias("finding")).filter(
        "finding IS NOT NULL"
    )
    return violations_df.selectExpr(
        "row_no", "finding.*", "length(finding.value) AS value_length"
    )


def check_types_and_lengths(
    spark: SparkSession, source_dir: str, model: Model = ERP_MODEL
) -> DataFrame:
    """List staged values that violate the type and length constraints declared for the target database."""
    erp = ErpSource(spark, source_dir)
    types_by_table = {
        name: table.types for name, table in parse_table_models(model).items()
    }
    return union_all(
        _with_table_name(name, find_type_violations(erp.staged(name), types))
        for name, types in types_by_table.items()
        if types
    )
