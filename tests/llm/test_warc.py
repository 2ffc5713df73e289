import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, size

from ledgerstar.llm.queries import archive_round_trip
from ledgerstar.llm.warc import (
    coalesce_byte_ranges,
    read_index,
    read_pages,
    read_records,
    write_archives,
)
from ledgerstar.llm.warc_records import decode_record
from ledgerstar.sources.literals import create_literal_df
from tests.llm.corpus import to_multiset, generate_text
from tests.support import assert_matches_sql

SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999

# Synthetic pages; the tenth mimics WARC record framing.
PAGES = [
    (1, "http://a.example/1", LARGE),
    (7, "http://a.example/7", LARGE),
    (7, "http://a.example/7", LARGE),
    (None, "http://a.example/none", LARGE),
    (2, "http://b.example/é", SMALL),
    (3, "http://b.example/3", SMALL),
    (4, None, None),
    (5, "http://c.example/5", ""),
    (6, "http://c.example/6", generate_text(1, 200_000)),
    (8, "http://c.example/8", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00😀"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("web") / "an archive")
    pages_df = (
        create_literal_df(spark, PAGES, SCHEMA)
        .withColumns({"digest": lit(1), "payload": lit(2)})
        .coalesce(2)
    )
    write_archives(pages_df, archive_dir, archive_bytes=1000)
    return archive_dir


def build_expected_record(
    page_id: int | None, html: str | None, refers_to: int | None
) -> tuple:
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        record_type,
        refers_to,
    )


def test_large_duplicates_become_revisits_of_max_page_id(spark, archive):
    records_df = read_records(archive, read_index(spark, archive))
    expected = [
        build_expected_record(i, html, 7 if html == LARGE and i != 7 else None)
        for i, _, html in PAGES
    ]
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert to_multiset(records_df.select(*columns)) == to_multiset(expected)


def test_pages_round_trip_including_revisit_records(spark, archive, like_a_cluster):
    index_df = read_index(spark, archive)
    assert to_multiset(read_pages(archive, index_df)) == to_multiset(
        (i, url, html or "") for i, url, html in PAGES
    )
    assert to_multiset(
        read_pages(archive, index_df.filter("page_id = 1"))
    ) == to_multiset(PAGES[:1])


def test_index_covers_files_with_contiguous_gzip_members(spark, archive):
    end_offsets = {}
    for row in read_index(spark, archive).orderBy("archive", "offset").collect():
        assert row.offset == end_offsets.get(row.archive, 0)
        end_offsets[row.archive] = row.offset + row.length
        record = gzip.decompress(
            Path(archive, row.archive).read_bytes()[
                row.offset : end_offsets[row.archive]
            ]
        )
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert f"Content-Length: {len(block) - 4}".encode() in header.split(b"\r\n")
    assert len(end_offsets) > 2
    assert end_offsets == {
        path.name: path.stat().st_size
        for path in Path(archive).iterdir()
        if path.is_file()
    }


def test_coalesces_nearby_byte_ranges_into_one_request(spark):
    rows = [
        ("a", 0, 10),
        ("a", 10, 10),
        ("a", 25, 5),
        ("a", 36, 4),
        ("b", 10, 10),
        ("a", 1 << 30, 1),
    ]
    requests_df = coalesce_byte_ranges(
        create_literal_df(spark, rows, "archive string, offset bigint, length bigint"),
        5,
    )
    expected = [
        ("a", 0, 30, 3),
        ("a", 36, 40, 1),
        ("b", 10, 20, 1),
        ("a", 1 << 30, (1 << 30) + 1, 1),
    ]
    assert to_multiset(
        requests_df.select("archive", "start", "end", size("members"))
    ) == to_multiset(expected)


def test_corrupted_payload_fails_digest_check(spark, archive):
    row = read_index(spark, archive).filter("page_id = 3").first()
    record = gzip.decompress(
        Path(archive, row.archive).read_bytes()[row.offset : row.offset + row.length]
    )
    with pytest.raises(ValueError, match="digest"):
        # Deliberately corrupt the payload.
        decode_record(gzip.compress(record.replace(b"xxx", b"xyx")))


def test_url_encoding_prevents_header_injection(spark, tmp_path):
    pages_df = create_literal_df(
        spark, [(1, "http://a.example/ \r\nWARC-Type: revisit", "text")], SCHEMA
    )
    record = read_records(
        str(tmp_path), write_archives(pages_df, str(tmp_path))
    ).first()
    assert (record.url, record.record_type) == (
        "http://a.example/%20%0D%0AWARC-Type:%20revisit",
        "response",
    )


def test_empty_input(spark, tmp_path):
    assert (
        read_records(
            str(tmp_path),
            write_archives(create_literal_df(spark, [], SCHEMA), str(tmp_path)),
        ).collect()
        == []
    )


def test_archive_round_trip_matches_reference_sql(spark, small_source, like_a_cluster):
    assert_matches_sql(
        archive_round_trip(spark, small_source), "archive_round_trip", small_source
    )
