"""Find near-duplicate texts by trigram similarity without an all-pairs comparison.

Texts are deduplicated first. Candidate pairs come from MinHash LSH banding and are then verified
with their exact similarity, so there are no false positives.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ledgerstar.operators.joins import lookup
from ledgerstar.sources.scratch import materialized

# Higher values separate texts that only share a suffix such as "SARL", but require more bands.
HASHES_PER_BAND = 7

# False negative rate for pairs exactly at the threshold; it is lower for more similar pairs.
MISS_RATE = 0.001

# Large groups are salted into tiles of about this many members, so their joins spread across tasks.
TILE_SIZE = 1000

BUCKETS_PER_TASK = 5_000_000


def _make_band_hasher(
    bands: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a ``mapInArrow`` function that maps each text's trigram hashes to one LSH bucket per band."""
    multipliers = (
        np.random.default_rng(0).integers(
            1 << 64, size=(bands, HASHES_PER_BAND), dtype=np.uint64
        )
        | 1
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["hashes"].flatten().to_numpy().view(np.uint64)
            offsets = batch["hashes"].offsets.to_numpy()
            for band in multipliers:
                minhashes = [
                    np.minimum.reduceat(hashes * multiplier, offsets[:-1] - offsets[0])
                    for multiplier in band
                ]
                yield pa.record_batch(
                    {
                        "member": batch["text_id"],
                        "grp": np.sum(minhashes, axis=0).view(np.int64),
                    }
                )

    return assign_buckets


def _assign_tiles(members_df: DataFrame, smallest: int) -> DataFrame:
    """Keep groups with at least ``smallest`` members and hash each member to a ``tile`` in ``[0, tiles)``."""
    group_sizes_df = members_df.groupBy("grp").count().filter(col("count") >= smallest)
    tile_counts_df = materialized(
        group_sizes_df.selectExpr("grp", f"ceil(count / {TILE_SIZE}) AS tiles")
    )
    joined_df = lookup(members_df, tile_counts_df, ["grp"], "inner")
    return materialized(
        joined_df.selectExpr(
            "grp", "member", "tiles", "pmod(xxhash64(member), tiles) AS tile"
        )
    )


def _expand_candidate_pairs(df: DataFrame, tiled_df: DataFrame) -> DataFrame:
    """Pair each row with every ``partner`` in its ``grp``, using a salted join over the group's ``tiles``."""
    replicated_df = df.withColumn("tile", expr("explode(sequence(0L, tiles - 1))"))
    partners_df = tiled_df.selectExpr("grp", "tile", "member AS partner")
    # The output can be far larger than either side, so stop AQE from coalescing partitions by input size.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return replicated_df.repartition(num_partitions, "grp", "tile").join(
        partners_df, ["grp", "tile"]
    )


def _find_similar_texts(texts_df: DataFrame, threshold: float) -> DataFrame:
    """Return pairs ``(text_a, text_b)`` of distinct texts whose exact ``similarity`` is at least ``threshold``."""
    bands = int(
        np.ceil(
            np.log(MISS_RATE) / np.log1p(-(min(threshold, 0.99) ** HASHES_PER_BAND))
        )
    )
    num_partitions = max(
        texts_df.sparkSession.sparkContext.defaultParallelism,
        texts_df.count() * bands // BUCKETS_PER_TASK,
    )
    hashed_df = texts_df.repartition(num_partitions, "text_id").selectExpr(
        "text_id", "transform(trigrams, trigram -> xxhash64(trigram)) AS hashes"
    )
    buckets_df = _assign_tiles(
        hashed_df.mapInArrow(_make_band_hasher(bands), "member bigint, grp bigint"),
        smallest=2,
    )
    candidates_df = _expand_candidate_pairs(buckets_df, buckets_df).filter(
        "member < partner"
    )
    pairs_df = candidates_df.selectExpr(
        "member AS text_a", "partner AS text_b"
    ).distinct()
    for side in "ab":
        pairs_df = lookup(
            pairs_df,
            texts_df.selectExpr(f"text_id AS text_{side}", f"trigrams AS {side}"),
            [f"text_{side}"],
        )
    scored_df = pairs_df.selectExpr(
        "text_a",
        "text_b",
        "size(array_intersect(a, b)) / size(array_union(a, b)) AS similarity",
    )
    return scored_df.filter(col("similarity") >= threshold)


def find_similar_pairs(df: DataFrame, threshold: float) -> DataFrame:
    """Return pairs ``member_a < member_b`` whose texts have a trigram Jaccard ``similarity`` of at least ``threshold``.

    ``df`` has a unique ``member``, a unique bigint ``row_no`` and a ``text``. Members with identical
    texts are always paired; other pairs are missed with a probability of at most ``MISS_RATE``.
    """
    df = materialized(df.filter("length(text) >= 3"))
    trigrams = expr("array_distinct(regexp_extract_all(text, '(?s)(?=(...)).'))")
    texts_df = materialized(
        df.groupBy("text")
        .agg(F.min("row_no").alias("text_id"))
        .withColumn("trigrams", trigrams)
    )
    members_df = _assign_tiles(
        lookup(df, texts_df, ["text"]).selectExpr("text_id AS grp", "member"),
        smallest=1,
    )

    identical_df = (
        _expand_candidate_pairs(members_df, members_df)
        .filter("member < partner")
        .withColumn("similarity", lit(1.0))
    )
    tile_counts_df = members_df.select("grp", "tiles").distinct()
    text_pairs_df = lookup(
        _find_similar_texts(texts_df, threshold).withColumnRenamed("text_b", "grp"),
        tile_counts_df,
        ["grp"],
    )
    left_df = lookup(
        members_df.selectExpr("grp AS text_a", "member"),
        text_pairs_df,
        ["text_a"],
        "inner",
    )
    return identical_df.unionByName(
        _expand_candidate_pairs(left_df, members_df), allowMissingColumns=True
    ).selectExpr(
        "least(member, partner) AS member_a",
        "greatest(member, partner) AS member_b",
        "similarity",
    )
