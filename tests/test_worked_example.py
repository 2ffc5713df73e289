"""End-to-end tests on a small synthetic ERP dataset with hand-computed expected results.

The data covers a real ``INC`` code, the placeholder date, null and orphan keys, duplicate keys and ties.
"""

from datetime import datetime
from pathlib import Path

import pytest

from ledgerstar.jobs import JOBS
from ledgerstar.plans.wide.purchases import PURCHASES_COLUMNS
from ledgerstar.plans.wide.sales import SALES_COLUMNS
from ledgerstar.sources.lake import Lake
from tests.support import make_line, collect_sorted, write_source

FILLER = datetime(1900, 1, 1)
MARCH_1 = datetime(2024, 3, 1)
MARCH_5 = datetime(2024, 3, 5)
EDGE_CASE_TEXT = ' é, "quoted"\\\r\nsecond line\r '
UNKNOWN = "Inconnu"


def make_delivery_line(
    dl_no: int | None,
    document_no: str,
    account: str | None,
    article: str | None,
    amount: str,
    **overrides,
) -> dict:
    defaults = {"do_type": 6, "do_date": "2024-12-31", "dl_qte": "2", "dl_qtebc": "2"}
    return make_line(
        dl_no,
        do_piece=document_no,
        ct_num=account,
        ar_ref=article,
        dl_montantht=amount,
        **defaults | overrides,
    )


def header(
    document_no: str, payer: str | None, category: str, total: str, **overrides
) -> dict:
    domain = int(category != "Ventes")
    key_fields = {"do_piece": document_no, "do_domaine": domain, "ct_numpayeur": payer}
    return {**key_fields, "int_catcompta": category, "fnt_totalttc": total, **overrides}


def build_csv_file_row(table: str, *records: str) -> dict:
    return {
        "table_name": table,
        "file_name": f"{table}.csv",
        "content": "\n".join(records),
    }


INPUT_TABLES = {
    "f_famille": [
        {"fa_codefamille": "F1", "fa_intitule": " COLLECTION"},
        {"fa_codefamille": "F2", "fa_central": "NEGO"},
    ],
    "f_article": [
        {"ar_ref": "A", "fa_codefamille": "F1"},
        {"ar_ref": "B", "fa_codefamille": "F2"},
        {"ar_ref": "C", "fa_codefamille": "F9"},
        {"ar_ref": "C", "fa_codefamille": "F1"},
    ],
    "f_comptet": [
        {"ct_num": "C1", "ct_intitule": "First"},
        {"ct_num": "C1", "ct_intitule": "Second"},
        {"ct_num": "INC", "ct_intitule": "Real"},
        {
            "ct_num": "S1",
            "ct_intitule": "Seller",
            "ct_numpayeur": "S1",
            "ct_ville": "Lyon",
        },
    ],
    "f_docligne": [
        make_delivery_line(
            1, "7", "C1", "B", "10.5", dl_datebl="05/03/2024", dl_design=EDGE_CASE_TEXT
        ),
        make_delivery_line(
            2,
            "FA8",
            "INC",
            "A",
            "20",
            dl_datebl="1900-01-01",
            dl_design="livrees par BL N° 42",
        ),
        make_delivery_line(None, "7", None, None, "1,5"),
        make_delivery_line(
            4,
            " 7 ",
            "S1",
            "A",
            "30",
            do_domaine=1,
            do_type=16,
            dl_qte="1",
            dl_datebl="2024-03-01",
        ),
        make_delivery_line(4, "7", "S1", "Z", "99", do_domaine=1),
        {"dl_no": 6, "ct_num": "dropped for lack of a reference"},
    ],
    "f_docentete": [
        header("7", "C1", "Ventes", "100", do_datelivr="2024-03-04"),
        header(
            "7 ",
            "S1",
            "ACHATS UE",
            "36",
            do_date="2024-03-01",
            do_datelivr="01/03/2024",
        )
        | {"int_expedit": "Fret aérien"},
        header("7", "S1", "Achats", "999"),
        header("P9", None, "Achats", "5", do_date="31/02/2024"),
        header("FA8", "INC", "Achatsx", "100"),
    ],
    "raw_files": [
        build_csv_file_row(
            "F_DOCREGL",
            "DR_NO,DO_PIECE,CT_NUMPAYEUR,DR_MONTANT",
            *(
                "1,FA8,INC,60",
                "2,FA8,,40",
                "1,FA8,INC,60",
                ",7,C1,50",
                ",7,C1,50",
                "3,7,,1",
                "4,,C1,2",
                "x,X1,C1,3",
            ),
        ),
        build_csv_file_row(
            "F_ARTSTOCK",
            "AR_REF,DE_NO,AS_QTESTO,CBMODIFICATION",
            "A,1,9,",
            "A,1,3,2024-01-01",
            "A,1,7,2024-01-01",
        ),
        build_csv_file_row("F_ARTSTOCK", "AS_QTESTO,AR_REF", "1,A", "5,Q"),
        build_csv_file_row("P_EMPTY", "REF"),
    ],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("example"), **INPUT_TABLES)


@pytest.fixture(scope="module")
def published(spark, source, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    return lake, JOBS["publish_csv_tables"](spark, source, lake.root)


def test_wide_tables(published):
    lake, _ = published
    sales_columns = (
        "dl_no",
        "raison_sociale",
        "num_bl",
        "famille_client",
        "libelle_famille",
        "libelle_sous_famille",
        "tot_ht",
    )
    assert collect_sorted(lake.wide.read("ventes"), *sales_columns) == [
        (None, None, None, None, None, None, None),
        (1, "First", None, "F2", "NEGO", None, 10.5),
        (1, "Second", None, "F2", "NEGO", None, 10.5),
        (2, "Real", "42", "F1", "ACHA", "COLLECTION", 20),
        (4, "Seller", None, None, None, None, 99),
        (4, "Seller", None, "F1", "ACHA", "COLLECTION", 30),
    ]
    purchases_columns = (
        "bon_de_commande",
        "total_ttc",
        "ville",
        "code_article",
        "qte_fact",
        "libelle_famille",
        "mois",
    )
    assert collect_sorted(lake.wide.read("achats"), *purchases_columns) == [
        ("7", 36, "Lyon", "B", 2, "NEGO", 3),
        ("P9", 5, None, None, None, None, None),
    ]
    assert collect_sorted(lake.counts(), "counter", "value") == [
        ("completed_families", 2),
        ("lost_document_numbers", 1),
    ]


@pytest.mark.parametrize(
    ("schema", "table", "members"),
    [
        (
            "ventes",
            "dim_famillesarticles",
            [
                ("INC", UNKNOWN, UNKNOWN),
                ("F2", "NEGO", None),
                ("F1", "ACHA", "COLLECTION"),
            ],
        ),
        (
            "ventes",
            "dim_article",
            [
                ("INC", UNKNOWN, 1),
                ("B", EDGE_CASE_TEXT, 2),
                ("A", "livrees par BL N° 42", 3),
                ("Z", None, 1),
            ],
        ),
        (
            "ventes",
            "dim_client",
            [("INC", UNKNOWN), ("C1", "First"), ("INC", "Real"), ("S1", "Seller")],
        ),
        (
            "ventes",
            "dim_temps",
            [
                (FILLER, 1900, 1, 1),
                (FILLER, 1900, 1, 1),
                (MARCH_1, 2024, 3, 1),
                (MARCH_5, 2024, 3, 5),
            ],
        ),
        (
            "achats",
            "dim_famille_article",
            [("INC", UNKNOWN, UNKNOWN), ("F2", "NEGO", None)],
        ),
        ("achats", "dim_article", [("INC", UNKNOWN, 1), ("B", EDGE_CASE_TEXT, 2)]),
        ("achats", "dim_fournisseur", [("INC", UNKNOWN), ("S1", "Seller")]),
        ("achats", "dim_date", [(FILLER, 1900, 1, 1, 1), (MARCH_1, 2024, 3, 1, 1)]),
        (
            "achats",
            "dim_mode_expedition",
            [("INCONNU", UNKNOWN), ("FRET_AÉRIEN", "Fret aérien")],
        ),
    ],
)
def test_dimensions(published, schema, table, members):
    actual = collect_sorted(published[0].star(schema).read(table))
    assert [row[: len(members[0]) + 1] for row in actual] == [
        (surrogate_key, *row) for surrogate_key, row in enumerate(members, 1)
    ]


def test_facts(published):
    sales_df = published[0].star("ventes").read("fact_ventes")
    purchases_df = published[0].star("achats").read("fact_achats")
    assert collect_sorted(
        sales_df, "dl_no", "num_cde", "dim_client_id", "dim_article_id", "dim_temps_id"
    ) == [
        (None, 7, 1, 1, 1),
        (1, 7, 2, 2, 4),
        (1, 7, 2, 2, 4),
        (2, None, 3, 3, 2),
        (4, 7, 4, 3, 3),
        (4, 7, 4, 4, 1),
    ]
    key_columns = (
        "bon_de_commande",
        "date_id",
        "fournisseur_id",
        "article_id",
        "mode_id",
    )
    assert collect_sorted(purchases_df, *key_columns) == [
        ("7", 2, 2, 2, 2),
        ("P9", 1, 1, 1, 1),
    ]


def test_csv_exports_start_with_single_bom_and_round_trip(published):
    lake, totals_df = published
    exports = collect_sorted(lake.reports.read("exports"))
    assert len(exports) == 13
    for zone, name, export_dir in exports:
        exported_df = lake.exports(zone).read(name)
        expected_header = f"\ufeff{','.join(exported_df.columns)}\n".encode()
        assert {
            file.read_bytes()[: len(expected_header)]
            for file in Path(export_dir).glob("*.csv")
        } == {expected_header}
    for name, columns in (("ventes", SALES_COLUMNS), ("achats", PURCHASES_COLUMNS)):
        assert collect_sorted(lake.exports("wide").read(name)) == collect_sorted(
            lake.wide.read(name), *columns
        )
    sales_totals = {
        row[2]: row[3:]
        for row in collect_sorted(totals_df)
        if row[:2] == ("wide", "ventes")
    }
    assert sales_totals["tot_ht"] == (17, 6, 5, None, 170)
    assert sales_totals["date_bl"] == (6, 6, 4, 4 * 19, None)
    assert sales_totals["numero_plan"] == (26, 6, 0, 0, None)


EXPECTED_RESULTS = {
    "check_primary_keys": [
        ("f_article", "C", "ar_ref", "repeated", 2, 3),
        ("f_comptet", "C1", "ct_num", "repeated", 2, 1),
        ("f_docligne", None, "dl_no", "null_key", 1, 3),
        ("f_docligne", "4", "dl_no", "repeated", 2, 4),
    ],
    "check_foreign_keys": [
        ("f_article", 3, "fa_codefamille", "f_famille", "F9"),
        ("f_docligne", 5, "ar_ref", "f_article", "Z"),
    ],
    "check_required_values": [
        ("f_docligne", 3, "dl_no"),
        ("f_famille", 2, "fa_intitule"),
    ],
    "check_types_and_lengths": [("f_docligne", 3, "dl_montantht", "amount", "1,5", 3)],
    "load_relational_model": [
        ("f_article", 1, "A", "loaded", None),
        ("f_article", 2, "B", "parent_rejected", "fa_codefamille"),
        ("f_article", 3, "C", "orphan", "fa_codefamille"),
        ("f_article", 4, "C", "loaded", None),
        ("f_comptet", 1, "C1", "loaded", None),
        ("f_comptet", 2, "C1", "duplicate", "ct_num"),
        ("f_comptet", 3, "INC", "loaded", None),
        ("f_comptet", 4, "S1", "loaded", None),
        ("f_docligne", 1, "1", "parent_rejected", "ar_ref"),
        ("f_docligne", 2, "2", "loaded", None),
        ("f_docligne", 3, None, "missing_value", "dl_no"),
        ("f_docligne", 4, "4", "loaded", None),
        ("f_docligne", 5, "4", "orphan", "ar_ref"),
        ("f_famille", 1, "F1", "loaded", None),
        ("f_famille", 2, "F2", "missing_value", "fa_intitule"),
    ],
    "reconcile_payments_with_headers": [
        (None, "C1", 1, 2, None, None, "no_document"),
        ("7", None, 1, 1, None, None, "no_payer"),
        ("7", "C1", 2, 100, None, 100, "ok"),
        ("FA8", "INC", 2, 100, None, 100, "ok"),
        ("X1", "C1", 1, 3, None, None, "no_header"),
    ],
    "stock_cover_by_article": [
        ("A", 2, 4, 0, 2, 180),
        ("B", 0, 0, 0, 2, 0),
        ("Q", 1, 5, 0, 0, None),
    ],
    "deliveries_on_time_in_full": [
        (0, "C1", 2024, 1, 1, 0, 1, 0, 0),
        (0, "INC", None, 1, 0, 0, 0, 0, None),
        (1, "S1", 2024, 1, 1, 1, 0, 0, 0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_checks_and_reports(spark, source, name):
    assert collect_sorted(JOBS[name](spark, source)) == EXPECTED_RESULTS[name]


def test_validates_custom_data_model_and_reports_missing_tables(
    spark, source, lake_dir
):
    model = {
        "f_docentete": {
            "key": ["do_piece", "do_domaine"],
            "references": {"ct_numpayeur": "F_DOCREGL.CT_NUMPAYEUR"},
        },
        "F_ARTSTOCK": {
            "key": ["AR_REF", "DE_NO"],
            "types": {"AR_REF": 1},
            "references": {"DE_NO": "depots"},
        },
    }
    violations_df = JOBS["check_declared_model"](spark, source, lake_dir, model)
    assert collect_sorted(
        violations_df, "file_id", "record_no", "column_name", "rule", "value"
    ) == [
        (None, 2, "ct_numpayeur", "reference", "S1"),
        (None, 3, "ct_numpayeur", "reference", "S1"),
        (2, 2, "AR_REF,DE_NO", "repeated_key", None),
        (2, 3, "AR_REF,DE_NO", "repeated_key", None),
        (3, 1, "DE_NO", "required", None),
        (3, 2, "DE_NO", "required", None),
    ]
    reports = Lake(spark, lake_dir).reports
    counts = {row[:3]: row[3] for row in collect_sorted(reports.read("model_rules"))}
    assert len(counts) == 9
    assert (
        counts["F_ARTSTOCK", "AR_REF", "length"],
        counts["F_ARTSTOCK", "DE_NO", "reference"],
    ) == (0, None)
    assert collect_sorted(reports.read("absent_tables"), "table_name") == [("depots",)]
    composite_key_model = {"f_docligne": {"key": ["dl_no", "ct_num"]}}
    assert collect_sorted(
        JOBS["check_primary_keys"](spark, source, composite_key_model), "key_value"
    ) == [(None,), ("4,S1",)]


def test_discovers_join_key_between_payments_and_headers(spark, source):
    joins = {
        row[:4]: row[4:]
        for row in collect_sorted(JOBS["discover_file_joins"](spark, source))
    }
    assert joins["f_docentete", "do_piece", "F_DOCREGL", "DO_PIECE"] == (
        "reussite",
        7,
        6,
        2,
        3,
    )
    assert joins["f_article", "ar_ref", "F_DOCREGL", "DO_PIECE"] == (
        "sin_interseccion",
        7,
        0,
        0,
        0,
    )


def test_search_columns_matches_names_in_selected_tables_and_all_files(spark, source):
    assert collect_sorted(
        JOBS["search_columns"](spark, source, "REF", ["f_article", "f_fam*"])
    ) == [
        ("files", "F_ARTSTOCK", "AR_REF", 5, "1–10 lignes"),
        ("files", "P_EMPTY", "REF", 0, "Vide"),
        ("table", "f_article", "ar_ref", 4, "1–10 lignes"),
    ]


def test_persists_table_lists_header_lists_and_paired_tables(spark, source, lake_dir):
    JOBS["profile_table_sizes"](spark, source, lake_dir, "f_art*")
    JOBS["extract_file_headers"](spark, source, lake_dir)
    JOBS["join_result_duplicates"](
        spark, source, lake_dir, ["f_docentete", "f_comptet"]
    )
    reports = Lake(spark, lake_dir).reports
    assert collect_sorted(reports.read("empty_tables")) == [
        ("P_EMPTY",),
        ("f_artfourniss",),
    ]
    assert collect_sorted(reports.read("non_empty_tables")) == [
        ("F_ARTSTOCK",),
        ("F_DOCREGL",),
        ("f_article",),
    ]
    assert (
        reports.read("tables_over_10_rows").isEmpty()
        and reports.read("tables_over_100_rows").isEmpty()
    )
    headers = dict(reports.read("header_lists").collect())
    assert headers["F_DOCREGL"] == ["DR_NO", "DO_PIECE", "CT_NUMPAYEUR", "DR_MONTANT"]
    paired_df = reports.table("paired_f_comptet").read(["ct_numpayeur~ct_num"])
    assert collect_sorted(paired_df, "row_no_doc", "row_no_cmp") == [
        (1, 1),
        (2, 4),
        (5, 3),
    ]
