"""Prefilter the input of a join or aggregation to avoid shuffling irrelevant rows.

Any number of keys is aggregated into a Bloom filter of bounded size, which is broadcast. It has no false
negatives. The false positive rate is about 6% with ten million keys and nearly 100% with a hundred
million. False positives reduce the savings but don't affect the result of the exact step that follows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ledgerstar.functions.text import quoted

# Bloom filter size in 64-bit words; must be a power of two.
SIEVE_WORDS = 1 << 20


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys_df`` and rows that definitely don't.

    Key types must match on both sides.
    """
    key_hash = f"xxhash64({', '.join(map(quoted, on))})"
    word_index = f"({key_hash} & {SIEVE_WORDS - 1})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 50)
    )
    bloom_df = broadcast(
        keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({mask}) AS _bits")
        )
    )
    might_contain = expr(f"_word = {word_index} AND (~_bits & ({mask})) = 0")
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )


def split_possible_duplicates(
    df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates and rows whose key is definitely unique. Only the keys are shuffled."""
    return split_by_bloom_filter(
        df, df.groupBy(*on).agg(expr("count(*) AS _rows")).filter("_rows > 1"), on
    )
