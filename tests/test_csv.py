"""Tests for CSV parsing and ingestion. All files, including the malformed ones, are synthetic."""

import csv
import io
import random

from ledgerstar.operators.csv_files import parse_files
from ledgerstar.plans.raw_files.inventory import extract_file_headers
from ledgerstar.plans.raw_files.records import stage_raw_files
from ledgerstar.sources.lake import Lake
from ledgerstar.sources.literals import create_literal_df
from ledgerstar.streaming.files import stream_ingest_files
from tests.awkward import BOM, NBSP
from tests.support import collect_sorted, write_source

EDGE_CASE_TOKENS = [
    '"',
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    NBSP,
    BOM,
    "#",
    "'",
    "a",
    "NA",
    "é",
    "\N{GRINNING FACE}",
]


def generate_edge_case_text(rng: random.Random) -> str:
    return "".join(rng.choices(EDGE_CASE_TOKENS, k=rng.randint(0, 5)))


def parse_contents(spark, contents: list[str]) -> list:
    files_df = create_literal_df(
        spark,
        [(n, "t.csv", c) for n, c in enumerate(contents)],
        "n int, file_name string, content string",
    )
    return sorted(parse_files(files_df).collect())


def test_csv_writer_output_round_trips_exactly(spark):
    rng = random.Random(1)
    tables = [
        [
            [generate_edge_case_text(rng) for _ in range(rng.randint(1, 3))]
            for _ in range(20)
        ]
        for _ in range(200)
    ]
    contents = []
    for records in tables:
        buffer = io.StringIO()
        writer_options = rng.choice(
            [
                {"lineterminator": "\r\n"},
                {"lineterminator": "\n", "quoting": csv.QUOTE_ALL},
            ]
        )
        csv.writer(buffer, **writer_options).writerows([["A", " B ", "c,d"], *records])
        contents.append(rng.choice(["", BOM]) + buffer.getvalue())
    assert [
        (file.header, file.records) for file in parse_contents(spark, contents)
    ] == [(["A", "B", "c,d"], t) for t in tables]


def test_large_files_and_long_fields_are_parsed_in_full(spark):
    many_records = "A,B\n" + '1,"x"\n' * 200_000
    many_quotes = 'A\n"' + 'x""' * 200_000 + '"'
    complete, quoted, truncated = parse_contents(
        spark, [many_records, many_quotes, many_records + '2,"cut']
    )
    assert len(complete.records) == 200_000
    assert quoted.records == [['x"' * 200_000]]
    assert (truncated.status, truncated.records) == ("unreadable", None)


def test_staging_partitions_records_by_table_and_reports_unreadable_files(
    spark, tmp_path, lake_dir
):
    files = [("KEPT", "A,B\n1,NA\n0,\n"), ("ALL_ZERO", "A\n0\n"), ("KEPT", 'A\n"cut')]
    source = write_source(
        tmp_path / "erp",
        raw_files=[dict(table_name=t, file_name="x.csv", content=c) for t, c in files],
    )
    stage_raw_files(spark, source, lake_dir)
    lake = Lake(spark, lake_dir)
    records_table = lake.staging.table("file_records")
    assert [row.record for row in records_table.read(["KEPT"]).collect()] == [
        {"A": "1", "B": None}
    ]
    assert len(records_table.folders()) == 1
    assert collect_sorted(
        lake.reports.read("file_inventory").filter("status = 'unreadable'"), "file_id"
    ) == [(3,)]


def test_reads_raw_files_from_a_directory(spark, tmp_path):
    (tmp_path / "raw_files" / "F STOCK+").mkdir(parents=True)
    (tmp_path / "raw_files" / "F STOCK+" / "part 1.csv").write_bytes(
        f"{BOM}AR_REF,QTÉ\r\nA1,2\r\n".encode()
    )
    (tmp_path / "raw_files" / "P_UNITE.csv").write_bytes(b"CODE\n")
    (tmp_path / "raw_files" / "P_LATIN.csv").write_bytes("QTÉ\n".encode("latin-1"))
    headers = collect_sorted(
        extract_file_headers(spark, str(tmp_path)), "table_name", "column_name"
    )
    assert headers == [("F STOCK+", "AR_REF"), ("F STOCK+", "QTÉ"), ("P_UNITE", "CODE")]
    manifest = collect_sorted(
        stream_ingest_files(spark, str(tmp_path)), "file_name", "status"
    )
    assert manifest == [
        ("P_LATIN.csv", "unreadable"),
        ("P_UNITE.csv", "empty"),
        ("part 1.csv", "loaded"),
    ]
