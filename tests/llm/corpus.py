"""Small synthetic corpora for tests."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from ledgerstar.sources.literals import create_literal_df

# Column names the operators also use, included to test for name collisions.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "words",
    "secrets",
    "satisfies",
    "redacted",
    "score",
    "kept",
    "host",
    "count",
    "group",
    "node",
    "digest",
    "n_words",
    "features",
    "label",
    "share",
    "draw",
    "place",
    "length",
    "item",
    "leader",
    "paragraph",
    "a.b",
)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r"),
    (903, "x"),
    (904, "\ufeff😀 naïve İstanbul ΟΔΟΣ\u00a0\u2003 \x00 日本語"),
    (None, "a row without an id"),
    (None, None),
    (905, "a row that comes twice"),
    (905, "a row that comes twice"),
    (906, "one id"),
    (906, "with two texts"),
]


def generate_text(
    seed: int,
    n_words: int,
    syllables: str = "th an er on re ed nd ha at en es ou ing ly",
) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share almost no word 5-grams."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )
    return "\n".join(sentences)


def make_documents(spark, rows: Iterable[tuple], extra_schema: str = ""):
    """Build a multi-partition DataFrame of doc_id, text, the ``extra_schema`` columns and ``CONFLICTING_COLUMNS``."""
    df = create_literal_df(
        spark, rows, f"doc_id bigint, text string{extra_schema}"
    ).coalesce(3)
    return df.select("*", *(lit("other").alias(name) for name in CONFLICTING_COLUMNS))


def to_multiset(rows) -> Counter:
    """Count the occurrences of each row for order-insensitive comparison."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def table(directory: str, name: str) -> list[dict]:
    return pq.read_table(Path(directory, f"{name}.parquet")).to_pylist()
