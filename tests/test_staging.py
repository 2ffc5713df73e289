from datetime import datetime

from ledgerstar.plans.staging.tables import (
    StagingCounts,
    stage_all_tables,
    stage_lines,
    stage_table,
)
from ledgerstar.plans.staging.trail import quarantine_dropped_rows
from ledgerstar.sources.erp import ErpSource, compute_line_value
from ledgerstar.sources.exports import ExportFolder
from ledgerstar.sources.lake import Lake
from ledgerstar.sources.literals import create_literal_df
from tests.awkward import BOM
from tests.support import (
    get_executed_plan,
    make_line,
    collect_sorted,
    settings,
    write_source,
)

LINES = [
    {"dl_design": "NULL"},
    {"dl_no": 0, "dl_qte": "0.0"},
    {"do_ref": "0"},
    make_line(1, dl_qte="1,5", dl_qtebc="1.5", dl_design="LIVREES PAR BL 007"),
    make_line(
        2, dl_qte="2", dl_qtebc="964.0", dl_design="LIVREES PAR BL 8", dl_piecebl="BL9"
    ),
]


def test_staging_reports_counts_per_rule(spark, tmp_path, lake_dir):
    source = ExportFolder(spark, write_source(tmp_path / "erp", f_docligne=LINES))
    staging = Lake(spark, lake_dir).staging
    assert stage_table(source, "f_docligne", staging) == StagingCounts(
        raw_rows=5,
        junk_rows=2,
        no_reference_rows=1,
        backfilled_rows=1,
        unreadable_values=2,
        staged_rows=2,
    )
    staged_rows = collect_sorted(
        staging.read("f_docligne"), "dl_no", "dl_qte", "dl_qtebc", "dl_piecebl"
    )
    assert staged_rows == [(1, None, None, "007"), (2, 2.0, 964, "BL9")]


def test_quarantine_stores_dropped_rows_unchanged(spark, tmp_path, lake_dir):
    quarantine_dropped_rows(
        spark, write_source(tmp_path / "erp", f_docligne=LINES), lake_dir
    )
    quarantined_rows = collect_sorted(
        Lake(spark, lake_dir).quarantine.read("f_docligne"),
        "row_no",
        "dl_design",
        "reason",
    )
    assert quarantined_rows == [
        (1, "NULL", "empty"),
        (2, None, "zeros"),
        (3, None, "no_reference"),
    ]


def test_empty_result_writes_no_data_and_supersedes_previous_version(
    spark, tmp_path, lake_dir
):
    assert (
        stage_lines(
            spark, write_source(tmp_path / "full", f_docligne=LINES), lake_dir
        ).count()
        == 2
    )
    assert (
        stage_lines(
            spark, write_source(tmp_path / "junk", f_docligne=LINES[:3]), lake_dir
        ).count()
        == 0
    )
    assert Lake(spark, lake_dir).staging.table("f_docligne").folders() == []


def test_stages_unknown_tables_and_reports_corrupt_table(spark, tmp_path):
    rows = [(1, 0.0, False, " "), (2, 0.0, True, None), (3, None, None, "0")]
    schema = "row_no bigint, `n° lot.` double, flag boolean, label string"
    create_literal_df(spark, rows, schema).write.parquet(f"{tmp_path}/f_lot.parquet")
    (tmp_path / "f_broken.parquet").write_text("made-up bytes that are no Parquet file")
    report = collect_sorted(
        stage_all_tables(spark, str(tmp_path)),
        "table_name",
        "junk_rows",
        "staged_rows",
        "status",
    )
    assert report == [("f_broken", None, None, "failed"), ("f_lot", 1, 2, "written")]


def test_stages_csv_export_and_skips_rules_with_missing_columns(
    spark, tmp_path, caplog
):
    csv_text = f'{BOM}DL_NO, DO_DATE ,AC_REFCLIENT,DL_DESIGN\r\n7.0,04/05/2023,,"a ""b"", c"\r\n0,,,\r\n5,xx,R1,\r\n'
    (tmp_path / "F_DOCLIGNE.csv").write_bytes(csv_text.encode())
    assert collect_sorted(stage_lines(spark, str(tmp_path))) == [
        (1, 7, datetime(2023, 5, 4), None, 'a "b", c'),
        (3, 5, None, "R1", None),
    ]
    assert "af_reffourniss" in caplog.text


def test_report_scans_prune_unused_columns(spark, small_source):
    erp = ErpSource(spark, small_source)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        lines_plan = get_executed_plan(erp.sales_lines(value=compute_line_value()))
        accounts_plan = get_executed_plan(erp.accounts("ct_ville"))
    assert "PushedFilters: [IsNotNull(dl_no)]" in lines_plan
    assert "dl_design" not in lines_plan
    assert (
        "ReadSchema: struct<row_no:bigint,ct_num:string,ct_ville:string>"
        in accounts_plan
    )
