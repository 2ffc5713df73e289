"""Build dimensions with dense surrogate keys and an unknown member, and look up those keys."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dayofmonth, lit, month, year

from ledgerstar.operators.dedupe import keep_first
from ledgerstar.operators.joins import lookup
from ledgerstar.operators.ordering import with_row_number
from ledgerstar.sources.literals import create_literal_df

# Values of the unknown member in every dimension.
UNKNOWN_ID = 1
UNKNOWN_CODE = "INC"
UNKNOWN_TEXT = "Inconnu"
UNKNOWN_TIME = datetime(1900, 1, 1)


def build_dimension(
    df: DataFrame,
    id_column: str,
    key: str,
    order: Sequence[str],
    unknown_member: Mapping[str, object],
) -> DataFrame:
    """Build a dimension from the first row in ``order`` for each non-null ``key``, with ids starting at 2.

    ``unknown_member`` defines the dimension's columns and their values for id 1.
    """
    non_null_df = df.select(*dict.fromkeys([*unknown_member, *order])).filter(
        col(key).isNotNull()
    )
    dim_df = with_row_number(
        keep_first(non_null_df, [key], order), order, id_column, start=UNKNOWN_ID + 1
    )
    dim_df = dim_df.select(id_column, *unknown_member)
    unknown_df = create_literal_df(
        df.sparkSession,
        [(UNKNOWN_ID, *unknown_member.values())],
        dim_df.schema.toNullable(),
    )
    return unknown_df.unionByName(dim_df)


def build_date_dimension(
    df: DataFrame, source_column: str, id_column: str, key: str
) -> DataFrame:
    """Build a dimension of the distinct times in ``source_column``, with chronological ids, year, month and day."""
    dim_df = build_dimension(
        df.select(col(source_column).alias(key)),
        id_column,
        key,
        [key],
        {key: UNKNOWN_TIME},
    )
    return dim_df.withColumns(
        {"annee": year(key), "mois": month(key), "jour": dayofmonth(key)}
    )


def with_surrogate_key(
    df: DataFrame, source_column: str, dim_df: DataFrame, key: str, id_column: str
) -> DataFrame:
    """Add the surrogate key by joining ``source_column`` to the dimension's ``key``, defaulting to ``UNKNOWN_ID``.

    The unknown member is excluded from the join because its code may collide with a real one.
    """
    lookup_df = dim_df.filter(col(id_column) != UNKNOWN_ID).select(
        col(key).alias(source_column), id_column
    )
    return lookup(df, lookup_df, [source_column]).withColumn(
        id_column, coalesce(id_column, lit(UNKNOWN_ID))
    )


def assign_next_ids(
    members_df: DataFrame, existing_df: DataFrame, id_column: str
) -> DataFrame:
    """Assign consecutive ids after the maximum in ``existing_df``, ordered by the members' provisional ids."""
    max_id = existing_df.agg(F.max(id_column)).first()[0] or 0
    provisional_df = members_df.withColumnRenamed(id_column, "_offered_id")
    return with_row_number(
        provisional_df, ["_offered_id"], id_column, start=max_id + 1
    ).select(*members_df.columns)


def resolve_member_ids(
    members_df: DataFrame, existing_df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Reuse the ids of members found in ``existing_df`` and assign the next ids to new members."""
    joined_df = members_df.join(
        existing_df.select(*keys, col(id_column).alias("_stored_id")),
        list(keys),
        "left",
    )
    matched_df = joined_df.filter("_stored_id IS NOT NULL").withColumn(
        id_column, col("_stored_id")
    )
    new_df = assign_next_ids(
        joined_df.filter("_stored_id IS NULL"), existing_df, id_column
    )
    return matched_df.unionByName(new_df).select(*members_df.columns)
