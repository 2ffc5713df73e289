"""Detect benchmark contamination with a prefix-filtered set join, using built-in Spark functions.

A *window* is ``WINDOW_WORDS`` consecutive words of a benchmark item, or the entire item if it is shorter.
Each window is treated as a set of three-word *shingles*, ordered by ascending corpus frequency.
A matching document must contain all of them, so a one-shingle prefix is enough: words are compared
only where a window's rarest shingle occurs and the window fits within the document.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    xxhash64,
)

from ledgerstar.llm.frames import (
    select_with_barrier,
    doc_key,
    prepare_join_side,
    with_bloom_match,
    text_or_empty,
    join_on_key,
    anti_join_keys,
)
from ledgerstar.operators.joins import lookup
from ledgerstar.sources.scratch import materialized

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
MIN_HIT_PERCENT = 5

# Matches runs of ASCII letters, digits and non-ASCII characters. Assumes A-Z are already lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _tokenize_words() -> Column:
    return regexp_extract_all(
        translate(text_or_empty(), ascii_uppercase, ascii_lowercase),
        lit(WORD_PATTERN),
        0,
    ).alias("words")


def _index_range(start: Column, length: Column) -> Column:
    return sequence(start, start + length - 1)


def _ngram_at(words: Column, start: Column, length: Column) -> Column:
    # Inside a lambda, Spark's slice would copy the entire array on every call.
    return transform(_index_range(start, length), lambda index: words[index])


def _word_ngrams(words: Column, length: int) -> Column:
    """Return all n-grams of ``length`` words. A shorter array yields itself as the only n-gram."""
    width = least(size(words), lit(length))
    return transform(
        sequence(lit(0), size(words) - width),
        lambda start: _ngram_at(words, start, width),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = select_with_barrier(
        benchmark, col("item_id").cast("string").alias("item_id"), _tokenize_words()
    )
    windows = explode(_word_ngrams(col("words"), window_words)).alias("window")
    return items.filter("size(words) > 0").select("item_id", windows)


def _find_shingle_occurrences(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return every ``position`` of a benchmark ``shingle`` in the documents, and one ``opening`` row per document.

    No words are shuffled, regardless of benchmark size. The few Bloom filter false positives drop out in the prefix join.
    """
    widths = sorted(
        row[0]
        for row in shingles.select(least("length", lit(SHINGLE_WORDS)))
        .distinct()
        .collect()
    )
    shifted = (
        F.slice("words", shift + 1, size("words")).alias(f"w{shift}")
        for shift in range(SHINGLE_WORDS)
    )
    hashes = (
        xxhash64(array(*(f"run.w{shift}" for shift in range(width))))
        for width in widths or [SHINGLE_WORDS]
    )
    positions = (
        select_with_barrier(docs, doc_key(), _tokenize_words())
        .select(
            "key", size("words").alias("n_words"), arrays_zip(*shifted).alias("runs")
        )
        .select("key", "n_words", posexplode_outer("runs").alias("position", "run"))
        .select(
            "key",
            "n_words",
            "position",
            posexplode(array(*hashes)).alias("variant", "hash"),
        )
    )
    return (
        with_bloom_match(positions, shingles.select(col("shingle").alias("hash")))
        .withColumn("opening", expr("coalesce(position, 0) + variant = 0"))
        .filter("opening OR maybe")
        .selectExpr(
            "key", "n_words", "position", "IF(maybe, hash, NULL) AS shingle", "opening"
        )
    )


def _select_prefix_shingles(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each window's rarest shingle, with its ``offset`` and the window's ``length``.

    Windows with a shingle that is absent from the corpus can't match and are skipped.
    """
    frequencies = occurrences.groupBy("shingle").count()
    sort_key = struct(
        coalesce("count", lit(0)).alias("count"), "shingle", "offset", "length"
    )
    rarest = (
        lookup(shingles, frequencies, ["shingle"])
        .groupBy("window")
        .agg(F.min(sort_key).alias("rarest"))
    )
    return rarest.select("rarest.*").filter("count > 0").drop("count").distinct()


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int, min_hit_percent: int
) -> DataFrame:
    windows = materialized(_build_benchmark_windows(benchmark, window_words).distinct())
    shingles = (
        windows.select("window")
        .distinct()
        .select(
            "window",
            posexplode(_word_ngrams(col("window"), SHINGLE_WORDS)).alias(
                "offset", "run"
            ),
        )
        .select(
            "window",
            "offset",
            xxhash64("run").alias("shingle"),
            size("window").alias("length"),
        )
    )
    scanned = materialized(_find_shingle_occurrences(docs, shingles))
    occurrences = scanned.filter("shingle IS NOT NULL")
    candidates = (
        occurrences.join(
            prepare_join_side(_select_prefix_shingles(shingles, occurrences)), "shingle"
        )
        .withColumn("start", expr("position - offset"))
        .filter("length <= n_words AND start BETWEEN 0 AND n_words - length")
        .groupBy("key")
        .agg(collect_set(struct("start", "length")).alias("places"))
    )

    def extract_window(span: Column) -> Column:
        words = _ngram_at(col("words"), span["start"], span["length"])
        return struct(span.alias("place"), words.alias("window"))

    def span_to_indices(span: Column) -> Column:
        return _index_range(span["start"], span["length"])

    candidate_docs = select_with_barrier(
        join_on_key(docs.select(doc_key(), "text"), candidates),
        "key",
        "places",
        _tokenize_words(),
    )
    hits = (
        lookup(
            candidate_docs.select("key", inline(transform("places", extract_window))),
            windows,
            ["window"],
            "inner",
        )
        .groupBy("key")
        .agg(
            size(
                array_distinct(
                    flatten(transform(collect_set("place"), span_to_indices))
                )
            ).alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    n_hit = coalesce("n_hit", lit(0)).cast("bigint")
    return lookup(
        scanned.filter("opening").select("key", "n_words"), hits, ["key"]
    ).select(
        "key",
        col("n_words").cast("bigint"),
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        (
            (n_hit > 0)
            & (100 * n_hit >= min_hit_percent * col("n_words").cast("bigint"))
        ).alias("contaminated"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return each document's exact overlap: ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

    ``benchmark`` needs ``item_id`` and ``text`` columns. A word is a hit if any matched window covers it.
    A document is contaminated if it has any hits and they make up at least ``min_hit_percent`` of its words.
    ``item_ids`` lists the distinct matched items, sorted as strings; a window shared by
    several items counts for all of them.

    Null and empty texts have no words, in either input. An item with a null id still produces hits but
    isn't listed. Duplicate documents get the same result, and an empty benchmark produces no hits.
    """
    overlap = _compute_overlap(docs, benchmark, window_words, min_hit_percent)
    return overlap.select("key.doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop documents flagged as contaminated by ``find_contamination``, preserving all columns."""
    return anti_join_keys(
        docs,
        _compute_overlap(docs, benchmark, window_words, min_hit_percent).filter(
            "contaminated"
        ),
    )
