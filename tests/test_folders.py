"""Tests for source folders with arbitrary table names, mismatched CSV headers and corrupt files."""

import gzip
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerstar.jobs import JOBS
from ledgerstar.sources.exports import ExportFolder
from ledgerstar.sources.formats import MARKED_CSV, write_files
from ledgerstar.sources.lake import Lake
from ledgerstar.sources.literals import create_literal_df
from ledgerstar.streaming.arrivals import process_available
from tests.support import collect_sorted, write_source


def test_each_csv_file_is_read_using_its_own_header(spark, tmp_path):
    folder = tmp_path / "F_ARTFOURNISS.csv"
    folder.mkdir()
    (folder / "1.csv").write_bytes(
        "\ufeffAF_REFFOURNISS,AR_REF,CT_NUM\r\nR1,ART1,SUP1\r\n".encode()
    )
    (folder / "2.csv").write_text("CT_NUM, af_reffourniss ,AR_REF\nSUP2,R2,ART2\n")
    (folder / "3.csv.gz").write_bytes(gzip.compress(b"AF_REFFOURNISS\nR3\n"))
    (folder / "4.csv").write_text("AF_REFFOURNISS,AR_REF,CT_NUM\nR4,ART4,SUP4\n")
    (folder / "5.csv").touch()
    assert collect_sorted(JOBS["stage_supplier_articles"](spark, str(tmp_path))) == [
        (1, "R1", "ART1", "SUP1"),
        (2, "R2", "ART2", "SUP2"),
        (3, "R3", None, None),
        (4, "R4", "ART4", "SUP4"),
    ]


def test_stream_rejects_csv_file_with_mismatched_header(spark, tmp_path, lake_dir):
    (tmp_path / "t.csv").mkdir()
    processed_rows = []

    def run_stream() -> None:
        stream_df = ExportFolder(spark, str(tmp_path)).stream(
            "t", "a string, b string", 10
        )
        process_available(
            stream_df,
            Lake(spark, lake_dir),
            "t",
            lambda batch_df, _: processed_rows.extend(collect_sorted(batch_df)),
        )

    (tmp_path / "t.csv" / "1.csv").write_bytes("\ufeffA,B\n1,2\n".encode())
    run_stream()
    (tmp_path / "t.csv" / "2.csv").write_text("B,A\n4,3\n")
    with pytest.raises(Exception, match="header"):
        run_stream()
    assert processed_rows == [("1", "2")]


def test_discovery_skips_table_with_truncated_file(spark, tmp_path, lake_dir):
    tables = {"f_docentete": [{"ct_numpayeur": "C1"}], "f_comptet": [{"ct_num": "C1"}]}
    source = write_source(
        tmp_path / "erp", without=("f_article", "f_docligne", "f_artfourniss"), **tables
    )
    articles_dir = Path(source, "f_article.parquet")
    articles_dir.mkdir()
    pq.write_table(
        pa.table({"row_no": [1], "ar_ref": ["C1"]}), articles_dir / "a.parquet"
    )
    # Deliberately truncated to simulate a corrupt file.
    (articles_dir / "b.parquet").write_bytes(
        (articles_dir / "a.parquet").read_bytes()[:40]
    )

    pairs_df = JOBS["discover_join_keys"](spark, source, lake_dir)
    assert collect_sorted(pairs_df.filter("common_values > 0")) == [
        ("ct_numpayeur", "f_comptet", "ct_num", "reussite", 1, 1)
    ]
    assert set(collect_sorted(pairs_df, "target_table")) == {
        ("f_comptet",),
        ("f_famille",),
    }
    assert collect_sorted(
        Lake(spark, lake_dir).reports.read("unreadable_tables"), "table_name"
    ) == [("f_article",)]


def test_stages_and_profiles_tables_with_arbitrary_names_and_schemas(
    spark, tmp_path, lake_dir
):
    # Both timestamps are 02:30 in Paris, one before and one after daylight saving time ends.
    early, late = (datetime(2024, 10, 27, hour, 30, tzinfo=UTC) for hour in (0, 1))
    edge_case_columns = {
        "a.b": ["0", "NA", "x", " ", "x"],
        "ratio": [0.0, float("nan"), -0.0, 0.0, None],
        "flag": [False, False, True, None, True],
        "seen": [early, None, late, None, None],
    }
    pq.write_table(pa.table(edge_case_columns), tmp_path / "P_Odd Name.parquet")
    pq.write_table(pa.table({"n": [0]}), tmp_path / "p_zero.parquet")
    pq.write_table(pa.table({"n": [1]}), tmp_path / "other.parquet")
    (tmp_path / "p_broken.parquet").write_text("made up, and no Parquet")
    csv_dir = tmp_path / "raw_files" / "T"
    csv_dir.mkdir(parents=True)
    (csv_dir / "1.csv").write_text("A,B\n1,x\n0,\n1,y\n")
    (csv_dir / "2.csv").write_text("B\nx\n")

    assert collect_sorted(
        JOBS["stage_and_profile_folder"](spark, str(tmp_path), lake_dir, "p_*")
    ) == [
        ("files", "T", "A", 4, 3, 2, 1),
        ("files", "T", "B", 4, 3, 3, 1),
        ("table", "p_odd name", "a.b", 5, 3, 3, 1),
        ("table", "p_odd name", "flag", 5, 3, 3, 1),
        ("table", "p_odd name", "ratio", 5, 3, 2, 1),
        ("table", "p_odd name", "seen", 5, 3, 2, 0),
        ("table", "p_zero", "n", 1, 0, 0, 0),
    ]
    lake = Lake(spark, lake_dir)
    assert lake.staging.table("p_zero").folders() == []
    assert collect_sorted(
        lake.reports.read("folder_tables"), "table_name", "status"
    ) == [
        ("other", "not_chosen"),
        ("p_broken", "unreadable"),
        ("p_odd name", "staged"),
        ("p_zero", "staged"),
    ]


def test_empty_export_includes_bom_and_header(spark, tmp_path):
    write_files(
        create_literal_df(spark, [], "a int, b string"), str(tmp_path / "t"), MARKED_CSV
    )
    assert [file.read_bytes() for file in tmp_path.glob("t/*.csv")] == [
        "\ufeffa,b\n".encode()
    ]
