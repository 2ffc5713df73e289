"""Tests for incremental runs against a lake populated by earlier runs."""

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerstar.jobs import JOBS
from ledgerstar.plans.incremental.accounts import (
    upsert_accounts_some_columns,
    upsert_customer_dimension,
)
from ledgerstar.plans.incremental.facts import append_purchases_fact, upsert_sales_fact
from ledgerstar.plans.incremental.monthly_sales import refresh_monthly_sales
from ledgerstar.plans.warehouse.upkeep import compact
from ledgerstar.sources.lake import Lake
from ledgerstar.streaming.files import stream_ingest_files
from tests.support import (
    SCHEMAS,
    assert_matches_sql,
    corrupt_parquet_files,
    failing_write,
    make_line,
    count_new_rows,
    collect_sorted,
    week_timestamp,
    write_source,
)

BASE_LINES = [
    make_line(1, ct_num="C1", do_date="2023-01-10", dl_montantht="10"),
    make_line(2, ct_num="C1", do_date="2023-02-10", dl_montantht="20"),
    make_line(3, ct_num="C1", do_date="2023-03-10", dl_montantht="30"),
]
MOVED_TO_APRIL = make_line(
    2,
    ct_num="C1",
    do_date="2023-04-10",
    dl_montantht="25",
    extracted_at=week_timestamp(2),
)


@pytest.mark.parametrize("name", ["upsert_sales_fact", "append_purchases_fact"])
def test_loading_extracts_is_idempotent(spark, small_source, lake_dir, name):
    JOBS[name](spark, small_source, lake_dir)
    assert_matches_sql(JOBS[name](spark, small_source, lake_dir), name, small_source)


def test_account_upserts_are_idempotent(spark, small_source, lake_dir):
    for job, status_column in (
        (upsert_accounts_some_columns, "outcome"),
        (upsert_customer_dimension, "is_new"),
    ):
        first_run, second_run = (
            collect_sorted(job(spark, small_source, lake_dir).drop(status_column))
            for _ in range(2)
        )
        assert first_run == second_run
    unknown_member_df = (
        Lake(spark, lake_dir)
        .warehouse("ventes")
        .read("dim_client")
        .filter("dim_client_id = 1")
    )
    assert collect_sorted(unknown_member_df) == [
        (1, "INC", "Inconnu", "Inconnu", "Inconnu", "Inconnu")
    ]


def test_refresh_rewrites_only_affected_month_partitions(spark, tmp_path, lake_dir):
    refresh_monthly_sales(
        spark, write_source(tmp_path / "before", f_docligne=BASE_LINES), lake_dir
    )
    sales_table = Lake(spark, lake_dir).marts.table("monthly_sales")
    lines_table = Lake(spark, lake_dir).state.table("monthly_sales_lines")
    sales_folders_before = set(sales_table.folders())
    line_folders_before = lines_table.folders()
    updates = [
        MOVED_TO_APRIL,
        {**BASE_LINES[0], "extracted_at": week_timestamp(2)},
        {**BASE_LINES[1], "extracted_at": week_timestamp(1)},
    ]
    totals_df = refresh_monthly_sales(
        spark, write_source(tmp_path / "after", docligne_updates=updates), lake_dir
    )
    assert collect_sorted(totals_df, "mois", "line_count", "revenue") == [
        (1, 1, 10),
        (3, 1, 30),
        (4, 1, 25),
    ]
    assert {
        folder.rpartition("=")[2]
        for folder in sales_folders_before & set(sales_table.folders())
    } == {"202301", "202303"}
    assert count_new_rows(lines_table, line_folders_before) == 2

    compact(Lake(spark, lake_dir))
    assert collect_sorted(
        refresh_monthly_sales(spark, write_source(tmp_path / "none"), lake_dir)
    ) == collect_sorted(totals_df)


@pytest.mark.parametrize("table", ["monthly_sales_lines", "monthly_sales"])
def test_refresh_recovers_from_partial_failure_on_next_run(
    spark, tmp_path, lake_dir, table
):
    refresh_monthly_sales(
        spark, write_source(tmp_path / "base", f_docligne=BASE_LINES), lake_dir
    )
    with failing_write(table):
        refresh_monthly_sales(
            spark,
            write_source(tmp_path / "first", docligne_updates=[MOVED_TO_APRIL]),
            lake_dir,
        )
    updates = [
        MOVED_TO_APRIL,
        {**BASE_LINES[2], "do_domaine": 1, "extracted_at": week_timestamp(3)},
    ]
    totals_df = refresh_monthly_sales(
        spark, write_source(tmp_path / "second", docligne_updates=updates), lake_dir
    )
    assert collect_sorted(totals_df, "mois", "line_count", "revenue") == [
        (1, 1, 10),
        (4, 1, 25),
    ]


def test_appends_assign_load_numbers_and_prune_partitions_by_date(
    spark, tmp_path, lake_dir
):
    def make_purchase(document_no: str, day: int, **columns) -> dict:
        document_date = str(date(2023, 1, 1) + timedelta(days=day))
        return {
            "do_piece": document_no,
            "do_date": document_date,
            "int_catcompta": "Achats",
            "ct_numpayeur": "S",
            **columns,
        }

    initial_load = [make_purchase(f"B{day}", day) for day in range(150)]
    suppliers = [{"ct_num": "S", "ct_numpayeur": "S", "ct_intitule": "Stays"}]
    second_load = [make_purchase("N2", 140, extracted_at=week_timestamp(1))]
    first_source = write_source(
        tmp_path / "2",
        f_docentete=initial_load,
        f_comptet=suppliers,
        docentete_updates=second_load,
    )
    append_purchases_fact(spark, first_source, lake_dir)
    zone = Lake(spark, lake_dir).warehouse("achats")
    fact_table = zone.table("fact_achats")
    corrupt_parquet_files(
        *(folder for folder in fact_table.folders() if folder.endswith("=0"))
    )

    third_load = [
        make_purchase(document_no, 140, extracted_at=week_timestamp(2))
        for document_no in ("B140", "N2", "N3")
    ]
    append_purchases_fact(
        spark, write_source(tmp_path / "3", docentete_updates=third_load), lake_dir
    )
    assert collect_sorted(
        fact_table.read(["1"]).filter("load_no > 1"), "bon_de_commande", "load_no"
    ) == [("N2", 2), ("N3", 3)]
    assert collect_sorted(zone.read("dim_fournisseur"), "raison_sociale") == [
        ("Inconnu",),
        ("Stays",),
    ]


def append_source_rows(source: str, table: str, rows: list[dict]) -> None:
    pq.write_to_dataset(
        pa.Table.from_pylist(rows, SCHEMAS[table]), f"{source}/{table}.parquet"
    )


@pytest.mark.parametrize(
    ("name", "zone", "table"),
    [
        ("stream_upsert_lines", "marts", "current_lines"),
        ("stream_daily_sales", "state", "daily_sales_lines"),
    ],
)
def test_streaming_update_writes_only_the_changed_row(
    spark, tmp_path, lake_dir, name, zone, table
):
    source = write_source(tmp_path / "erp", without=("docligne_updates",))
    append_source_rows(
        source,
        "docligne_updates",
        [
            {**row, "row_no": row["dl_no"], "extracted_at": week_timestamp(1)}
            for row in BASE_LINES
        ],
    )
    JOBS[name](spark, source, lake_dir)
    lines_table = getattr(Lake(spark, lake_dir), zone).table(table)
    folders_before = lines_table.folders()
    append_source_rows(source, "docligne_updates", [{**MOVED_TO_APRIL, "row_no": 4}])
    JOBS[name](spark, source, lake_dir)
    assert (
        count_new_rows(lines_table, folders_before),
        lines_table.read().count(),
    ) == (1, 3)


def test_file_ingestion_reads_only_matching_manifest_partitions(
    spark, tmp_path, lake_dir
):
    def make_files(*file_ids: int) -> list[dict]:
        return [
            {
                "file_id": file_id,
                "table_name": "T",
                "file_name": "t.csv",
                "content": "A\n1",
            }
            for file_id in file_ids
        ]

    source = write_source(tmp_path / "erp", without=("raw_files",))
    append_source_rows(source, "raw_files", make_files(1, 10_001))
    stream_ingest_files(spark, source, lake_dir)
    zone = Lake(spark, lake_dir).raw_files
    corrupt_parquet_files(
        *(
            folder
            for folder in zone.table("manifest").folders()
            if folder.endswith("=0")
        )
    )
    append_source_rows(source, "raw_files", make_files(10_001, 10_002, 10_002, 10_003))
    stream_ingest_files(spark, source, lake_dir)
    assert collect_sorted(zone.read("records"), "file_id") == [
        (1,),
        (10_001,),
        (10_002,),
        (10_003,),
    ]
