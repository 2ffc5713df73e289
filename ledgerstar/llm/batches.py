"""Vectorised text processing within Spark tasks, on Arrow batch slices of bounded byte size."""

import os
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Iterable]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to array or list."""
    spark_schema = StructType.fromDDL(schema)
    _configure_workers(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, spark_schema) for columns in func(batches)
        )
        # The worker outlives the task, and its memory counts against the executor's.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns columns by name. Each group must have a bounded size."""
    spark_schema = StructType.fromDDL(schema)
    _configure_workers(df.sparkSession)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), spark_schema)),
        spark_schema,
    )


def _to_record_batch(columns: Columns, spark_schema: StructType) -> pa.RecordBatch:
    return pa.record_batch(
        [columns[name] for name in spark_schema.names],
        schema=to_arrow_schema(spark_schema),
    )


def _configure_workers(spark: SparkSession) -> None:
    # By default a text batch uses tens of megabytes of off-heap memory, which the JVM never releases.
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 * SLICE_BYTES)
    # Extend PYTHONPATH so workers can import this package from an accessible checkout without installing it.
    worker_env = spark.sparkContext.environment
    repo_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if repo_root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, repo_root])
    # Sharing the system allocator lets Arrow and NumPy reuse each other's freed memory.
    worker_env.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batch slices with about ``SLICE_BYTES`` of ``text``. Individual texts are never split."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, end in split_by_weight(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            ):
                yield func(batch.slice(start, end - start))

    return map_batches(df, process_slices, schema)


def filter_texts(
    df: DataFrame, text: Column, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter rows by applying ``predicate`` to size-bounded slices of non-null ``text``. Other columns stay in the JVM."""
    _configure_workers(df.sparkSession)

    @arrow_udf("boolean")
    def predicate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slices = split_by_weight(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
            yield pa.chunked_array(
                [predicate(texts[start:end]) for start, end in slices], pa.bool_()
            ).combine_chunks()
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic to prevent predicate pushdown past a repartition meant to distribute the work.
    return df.where(predicate_udf.asNondeterministic()(text))


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split into consecutive index ranges whose total weight, excluding the last element, is below ``limit``."""
    starts = np.flatnonzero(
        np.diff(start_offsets(weights) // limit, prepend=-1)
    ).tolist()
    return zip(starts, [*starts[1:], len(weights)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into a single array."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each segment's start offset, i.e. the exclusive prefix sum of ``lengths``."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Assign 0-based ids to distinct rows of 32-bit columns in order of first occurrence, without hash collisions."""
    rows = np.stack(columns, axis=1, dtype=np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(4 * len(columns)), len(rows), [None, pa.py_buffer(rows)]
    )
    return packed.dictionary_encode().indices.to_numpy()


def first_occurrence_mask(ids: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each id produced by ``factorize_rows``."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


@dataclass(frozen=True)
class Words:
    """Tokenized texts, storing each word in order as a ``vocabulary`` index and the row index of its text."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace: U+0009 to U+000D and the space character."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        row_indices = pc.list_parent_indices(token_lists).to_numpy()[is_word]
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            row_indices,
            np.bincount(row_indices, minlength=len(texts)),
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.bincount(self.rows[mask], minlength=len(self.counts))

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum the word weights in each text, given one integer weight per vocabulary entry."""
        return np.bincount(self.rows, weights[self.ids], len(self.counts)).astype(
            np.int64
        )


def to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the words joined as ``" one two "`` and the offset of each word's leading space."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), " "
    )[0].as_py()
    code_points = np.frombuffer(f" {joined} ".encode("utf-32-le"), np.uint32)
    return code_points, start_offsets(pc.utf8_length(words).to_numpy() + 1)


@cache
def category_mask(*categories: str) -> np.ndarray:
    """Return a mask over all code points that matches Unicode categories by prefix, e.g. ``L``, ``Lu`` or ``Nd``."""
    return np.logical_or.reduce(
        [
            np.strings.startswith(_unicode_categories(), category.encode())
            for category in categories
        ]
    )


@cache
def _unicode_categories() -> np.ndarray:
    code_points = range(sys.maxunicode + 1)
    return np.fromiter(
        map(unicodedata.category, map(chr, code_points)), "S2", len(code_points)
    )
