"""Write pages to indexed WARC files and read any selection of records by byte range.

The index is a Parquet table with one row per record, and is the source of truth for which files belong
to the archive. Readers filter the index and coalesce nearby records into a single range request.
Tasks open the files through PyArrow, so the folder must be on a shared disk, HDFS, S3 or GCS.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    sha1,
    sort_array,
    struct,
    when,
)

from ledgerstar.llm.batches import SLICE_BYTES, Columns, split_by_weight, map_batches
from ledgerstar.llm.frames import prepare_join_side, text_or_empty
from ledgerstar.llm.warc_records import decode_record, encode_record
from ledgerstar.operators.joins import lookup
from ledgerstar.sources.folder import Folder

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
ARCHIVE_RECORDS = 200_000
COMPRESSION_LEVEL = 4

# Records share a range request if they start in the same file segment and are at most MAX_GAP_BYTES apart.
READ_RANGE_BYTES = 4 << 20
MAX_GAP_BYTES = 64 << 10

INDEX_SCHEMA = "page_id bigint, url string, digest string, refers_to bigint, archive string, offset bigint, length bigint"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _with_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payloads = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumns({"digest": sha1("payload"), "payload_bytes": F.length("payload")})
    originals = (
        payloads.filter(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
        .drop("copies")
    )
    original = when(
        ~col("page_id").eqNullSafe(col("original.page_id")), col("original")
    )
    return (
        payloads.join(prepare_join_side(originals), "digest", "left")
        .withColumns(
            {"refers_to": original["page_id"], "refers_to_url": original["url"]}
        )
        .withColumn("payload", when(col("refers_to").isNull(), col("payload")))
        .drop("original")
    )


def _iter_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start, end in split_by_weight(
            pc.binary_length(batch["payload"]).fill_null(0).to_numpy(), SLICE_BYTES
        ):
            yield from batch.slice(start, end - start).to_pylist()


def _write_file(
    pages: Iterable[dict], uri: str, date: str, archive_bytes: int
) -> Columns:
    """Write one WARC file from ``pages``, stopping at the size or record limit, and return its index rows.

    The file is written to a temporary path and renamed to its content hash once complete, so a task
    retry can't corrupt a file that an earlier attempt added to the index.
    """
    fs, folder = _resolve_filesystem(uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    content_hash = hashlib.sha256()
    index = {
        name: []
        for name in ("page_id", "url", "digest", "refers_to", "offset", "length")
    }
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        for page in pages:
            record = encode_record(page, date, COMPRESSION_LEVEL)
            page |= {"offset": stream.tell(), "length": len(record)}
            for name, values in index.items():
                values.append(page[name])
            stream.write(record)
            content_hash.update(record)
            if (
                stream.tell() >= archive_bytes
                or len(index["offset"]) == ARCHIVE_RECORDS
            ):
                break
    archive = f"{content_hash.hexdigest()[:32]}.warc.gz"
    fs.move(temp_path, f"{folder}/{archive}")
    return {**index, "archive": [archive] * len(index["offset"])}


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new ``folder`` and return its index.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored and the others become
    revisit records. Rows tied on that id are all stored, and null ids sort lowest. A null or empty URL
    reads back as null. Duplicate rows produce duplicate records. Empty input produces an empty index
    and no WARC files.
    """
    uri = Folder(pages.sparkSession, folder).uri()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        page_iter = _iter_pages(batches)
        for first_page in page_iter:
            yield _write_file(chain([first_page], page_iter), uri, date, archive_bytes)

    map_batches(
        _with_revisits(pages, min_revisit_bytes), write_partition, INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index: each record's page id, URL, payload digest, revisit target, file and byte range."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def coalesce_byte_ranges(
    selection: DataFrame, max_gap_bytes: int = MAX_GAP_BYTES
) -> DataFrame:
    """Merge the selected index rows into range requests: ``archive``, ``start``, ``end`` and the gzip ``members``."""
    # The index is tiny compared with the data it references, so pin the partition count to prevent AQE coalescing.
    num_partitions = int(
        selection.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    offset_window = Window.partitionBy("archive", "stretch").orderBy("offset")
    gap = col("offset") - lag(expr("offset + length")).over(offset_window)
    return (
        selection.selectExpr(
            "archive", "offset", "length", f"offset DIV {READ_RANGE_BYTES} AS stretch"
        )
        .repartition(num_partitions, "archive", "stretch")
        .withColumn("opens", gap > max_gap_bytes)
        .withColumn("request", count_if("opens").over(offset_window))
        .groupBy("archive", "stretch", "request")
        .agg(
            F.min("offset").alias("start"),
            F.max(expr("offset + length")).alias("end"),
            sort_array(collect_list(struct("offset", "length"))).alias("members"),
        )
        .drop("stretch", "request")
    )


def read_records(
    folder: str, selection: DataFrame, max_gap_bytes: int = MAX_GAP_BYTES
) -> DataFrame:
    """Read the records for the selected index rows from the WARC files and verify their digests.

    ``payload_bytes`` and ``payload_digest`` describe the full payload; ``payload`` is null for revisit records.
    """
    uri = Folder(selection.sparkSession, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, path = _resolve_filesystem(uri)
        for batch in batches:
            for archive, start, end, members in zip(*batch.columns):
                with fs.open_input_file(f"{path}/{archive.as_py()}") as file:
                    data = file.read_at(end.as_py() - start.as_py(), start.as_py())
                offsets, lengths = (
                    column.to_numpy() for column in members.values.flatten()
                )
                for first, last in split_by_weight(lengths, SLICE_BYTES // 4):
                    byte_ranges = zip(
                        offsets[first:last] - start.as_py(), lengths[first:last]
                    )
                    records = [
                        decode_record(data[offset : offset + length])
                        for offset, length in byte_ranges
                    ]
                    yield {
                        name: [record[name] for record in records]
                        for name in records[0]
                    }

    return map_batches(
        coalesce_byte_ranges(selection, max_gap_bytes), read_partition, RECORD_SCHEMA
    )


def read_pages(folder: str, selection: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for the selected index rows, resolving revisit records.

    Each distinct payload is read once.
    """
    responses = read_index(selection.sparkSession, folder).filter("refers_to IS NULL")
    locations = responses.groupBy("digest").agg(
        F.min(struct("archive", "offset", "length")).alias("place")
    )
    ranges = locations.join(selection.select("digest").distinct(), "digest").select(
        "place.*"
    )
    payloads = read_records(folder, ranges).selectExpr(
        "payload_digest AS digest", "CAST(payload AS string) AS html"
    )
    return lookup(selection, payloads, ["digest"]).select("page_id", "url", "html")
