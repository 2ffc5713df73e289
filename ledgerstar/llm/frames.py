"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    from_json,
    inline,
    inline_outer,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    to_json,
    transform,
    xxhash64,
)

from ledgerstar.session import apply_job_settings
from ledgerstar.sources.folder import Folder
from ledgerstar.sources.scratch import materialized

MAX_BROADCAST_BYTES = 32 << 20

# Caps a Bloom filter at this many rows of two longs (16 MB), regardless of how many values it holds.
BLOOM_FILTER_SLOTS = 1 << 20

# Parquet splits only at row group boundaries, but a megabyte of text is enough work to justify a task.
ROW_GROUP_BYTES = 128 << 20
TASK_BYTES = 1 << 20

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus folder, repartitioning a single file that would be read by one task."""
    apply_job_settings(spark)
    corpus_dir = Folder(spark, folder)
    entry = f"{name}.parquet"
    rows = spark.read.parquet(f"{corpus_dir.path}/{entry}")
    if (
        corpus_dir.is_folder(entry)
        or not 2 * TASK_BYTES <= (size := corpus_dir.size(entry)) <= ROW_GROUP_BYTES
    ):
        return rows
    return rows.repartition(
        min(size // TASK_BYTES, spark.sparkContext.defaultParallelism)
    )


def text_or_empty(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def doc_key() -> Column:
    """Build a non-null key from the id and text hash, for joining results back to their source rows."""
    return struct(doc_id(), xxhash64("text").alias("text_hash")).alias("key")


def key_documents(docs: DataFrame) -> DataFrame:
    """Return each document's join ``key``, with its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(doc_key(), struct("*").alias("row"))


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_key`` is not in the ``key`` column of ``keys``.

    If ``keys`` is too large to broadcast, only documents that pass its Bloom filter go through a shuffle join.
    """
    rows = key_documents(docs)
    materialized_keys = materialized(keys.select("key"))
    if _can_broadcast(materialized_keys):
        return rows.join(broadcast(materialized_keys), "key", "left_anti").select(
            "row.*"
        )
    flagged = _with_key_bloom_match(rows, materialized_keys)
    false_positives = flagged.filter("maybe").join(
        materialized_keys, "key", "left_anti"
    )
    return flagged.filter("NOT maybe").unionByName(false_positives).select("row.*")


def join_on_key(docs: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Inner or semi join on ``key``. Broadcasts ``right`` if possible, else Bloom-filters ``docs`` before shuffling."""
    materialized_right = materialized(right)
    if _can_broadcast(materialized_right):
        return docs.join(broadcast(materialized_right), "key", how)
    return (
        _with_key_bloom_match(docs, materialized_right)
        .filter("maybe")
        .drop("maybe")
        .join(materialized_right, "key", how)
    )


def prepare_join_side(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for a join with documents, adding a broadcast hint if they are small enough.

    Above ``MAX_BROADCAST_BYTES``, or if the session disables broadcasts, the join falls back to a shuffle
    with the same result.
    """
    materialized_rows = materialized(rows)
    return (
        broadcast(materialized_rows)
        if _can_broadcast(materialized_rows)
        else materialized_rows
    )


def _can_broadcast(rows: DataFrame) -> bool:
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    return (
        rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def with_bloom_match(
    rows: DataFrame, members: DataFrame, num_slots: int = BLOOM_FILTER_SLOTS
) -> DataFrame:
    """Add a ``maybe`` column that is true where the row's 64-bit ``hash`` passes a Bloom filter of ``members``.

    The blocked Bloom filter has at most ``num_slots`` rows, so it can always be broadcast and ``rows``
    are never shuffled. At the default size, the false positive rate is 1 in 5,000 for a million members and
    1 in 20 for ten million. There are no false negatives.
    """
    bits = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(hash, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    slot = pmod("hash", lit(num_slots)).alias("slot")
    bits = expr(bits)
    bloom_filter = members.groupBy(slot).agg(bit_or(bits).alias("mask"))
    might_contain = col("mask").bitwiseAND(bits).eqNullSafe(bits).alias("maybe")
    return (
        rows.select("*", slot)
        .join(broadcast(bloom_filter), "slot", "left")
        .select(*rows.columns, might_contain)
    )


def _with_key_bloom_match(rows: DataFrame, keys: DataFrame) -> DataFrame:
    key_hash = xxhash64("key").alias("hash")
    return with_bloom_match(rows.select("*", key_hash), keys.select(key_hash)).drop(
        "hash"
    )


def select_with_barrier(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` behind an optimizer barrier, so a downstream filter or ``explode`` can't re-evaluate them."""
    return rows.select(inline_outer(array(struct(*columns))))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for each element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan as a literal."""
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>"))
    )


def bounded_sample(rows: DataFrame, size: int, per: str | None = None) -> DataFrame:
    """Deterministically sample at most ``size`` distinct documents, overall or for each non-null value of ``per``.

    A hash-based prefilter reduces the rows to about twice that many before any text is shuffled.
    """
    hashed = rows.withColumn(
        "draw", pmod(xxhash64("doc_id", "text"), lit(1 << 52)) / (1 << 52)
    )
    if per is None:
        return (
            hashed.filter(col("draw") * rows.count() < 2 * size)
            .distinct()
            .orderBy("draw")
            .limit(size)
            .drop("draw")
        )
    fractions = rows.groupBy(per).agg((2.0 * size / count("*")).alias("share"))
    candidates = (
        hashed.join(prepare_join_side(fractions), per)
        .filter("draw < share")
        .drop("share")
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy(per).orderBy("draw"))
    return (
        candidates.withColumn("place", row_number)
        .filter(col("place") <= size)
        .drop("place", "draw")
    )
