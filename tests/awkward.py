"""Generate edge-case rows for every source table. All values, including the corrupt ones, are synthetic.

Values are drawn from small pools to produce combinations of duplicate, missing and conflicting keys.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import SCHEMAS, week_timestamp, write_source

NBSP = "\N{NO-BREAK SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

MISSING_VALUES = [
    None,
    "",
    "  ",
    NBSP,
    "\t\N{EM SPACE}\n",
    "NA",
    "NULL",
    "None",
    "n/a",
    "nan",
]
ZEROS = ["0", "0.0", " -0 ", "0e5"]
NUMBERS = [
    *ZEROS,
    "1",
    "2",
    "2.0",
    "3.5",
    "12",
    " 12 ",
    f"{NBSP}7.25",
    "+4.",
    ".5",
    "-3.25",
    "1.2E+03",
    "0.0000005",
    "-1.2345675",
    "40",
    "1,5",
    "1d",
    "NaN",
    "Infinity",
    "1e999",
    "9007199254740993",
]
TIMES = [
    "2023-05-04",
    "04/05/2023",
    " 2023-05-04 00:00:00 ",
    "2023-05-04 10:30:00",
    "26/03/2023 02:30:00",
    "2024-02-29",
    "2022-12-31 23:59:59",
    "2025-01-19 02:00:00",
    "2025-02-10",
    "2025-06-01",
    "1900-01-01",
    "0001-01-01",
    "31/12/9999",
    "31/02/2023",
    "2023-05-04 24:00:00",
    "0000-00-00",
    "2023-05",
    "xx",
]
ACCOUNTS = [
    "C1",
    "C1",
    "C1",
    "c1",
    "C1 ",
    "C2",
    "C3",
    "F1",
    "F2",
    "INC",
    "007",
    " NA",
    "C4",
    "C5",
    "C6",
    "C7",
]
DOCUMENTS = [
    "1",
    "1 ",
    f"{NBSP}1",
    "2",
    "3",
    "4.0",
    "FA05",
    "fa05",
    "007",
    " None ",
    *map(str, range(10, 40)),
]
FAMILIES = ["F1", "F2", "f1", "F1 ", "INC", "F3", "F4", "x" * 51]
TEXTS = [
    "0",
    "Inconnu",
    "Éric & Fils",
    "ÉRIC ET FILS",
    'a "quoted", text\\',
    "two\r\nlines",
    " padded ",
    "y" * 300,
    "\N{GRINNING FACE}" * 60,
]

VALUE_POOLS = {
    "dl_no": [0, -1, 2**62, *range(1, 150)],
    "do_domaine": [0, 0, 0, 1, 1, 2],
    "do_piece": DOCUMENTS,
    "dl_piecebc": [f"BC{number}" for number in range(300)],
    "dl_piecebl": [*MISSING_VALUES * 10, *map(str, range(200))],
    "do_ref": ["FAC 1", "fac-1", "FAC1", "--", "1", "C1"],
    "ct_num": ACCOUNTS,
    "ct_numpayeur": [*ACCOUNTS, "NOBODY"],
    "ar_ref": ["A1", "A1", "A1", "a1", "A1 ", "A2", "A3", "INC", "007", "A4", "z" * 51],
    "af_reffourniss": [None, "S1", "S2", "s1", "007"],
    "ac_refclient": [None, "R1", "0"],
    "dl_design": [
        *TEXTS,
        "LIVREES PAR BL N° 77",
        "xlivree par bl007 et BL 8",
        f"LIVREE{NBSP}PAR\n BL  N 5",
        "LIVRÉES PAR BL 7",
        "LIVREES PAR BL No 7, LIVREES PAR BL 9",
    ],
    "int_catcompta": [
        "Achats France",
        "ACHATS",
        "achats-UE",
        "Achats\n",
        "Achatsé",
        "Achats_UE",
        " Achats",
        "Ventes",
    ],
    "int_expedit": [
        "Route",
        "ROUTE",
        "Inconnu",
        "Transporteur affrété régional",
        "Transporteur affrété national",
    ],
    "fnt_totalttc": ["12", "12.0", "12.0000004", "5", "x"],
    "fa_codefamille": FAMILIES,
    "fa_central": [*MISSING_VALUES, "FABR", " NEGO ", " None "],
    "fa_intitule": [
        "COLLECTION",
        " COLLECTION ",
        "Collection",
        "THERMODUR FINITION",
        "y" * 300,
    ],
    "ct_siret": [
        "123 456 789 00011",
        "12345678900011",
        "00000000000000",
        "123",
        *(f"{n:014d}" for n in range(1, 20)),
    ],
    "ct_telephone": [
        "00 11 22 33 44",
        "00.11.22.33.44",
        "0000000000",
        *(f"{n:010d}" for n in range(1, 20)),
    ],
}
NUMBER_COLUMNS = (
    "dl_qte",
    "dl_prix",
    "dl_montant",
    "fnt_",
    "ar_prix",
    "af_prix",
    "af_delai",
)
ROW_COUNTS = {
    "f_docligne": 400,
    "docligne_updates": 300,
    "f_docentete": 200,
    "docentete_updates": 100,
    "comptet_updates": 120,
}

FILE_CONTENTS = [
    f'{BOM}DR_NO, DR_DATE ,DR_MONTANT,dr_no\r\n1,04/05/2023,"1,5",x\r\n2.0,xx,1e2\r\n\r\n0,,0.0,NA\r\n',
    'DR_LIBELLE,DR_NO\n"two\r\nlines",3\n"say ""hi""",1.5\n back\\slash ,\n""\n \n',
    "\n\nDR_NO\n\n7",
    "A,B\n0,0\n0,x\n",
    "A,B\n0,0\n0,1\n,\n",
    '"A","B ""2"""\n1,2\n',
    "A,B",
    "A,A\n1,2\n",
    "A, A\n1,2\n",
    "A,,B\n1,2,3\n",
    "A,B\n1,2,3\n",
    "A,B\n1,2,\n",
    'A,B\n1,"cut off',
    'A,B\n1,in"side\n',
    'A,B\n"1"x,2\n',
    'A,B\n "1",2\n',
    BOM,
    "\r\n",
    "",
    None,
]


def _generate_value(rng: random.Random, table: str, column: str, is_blank_row: bool):
    is_string = str(SCHEMAS[table].field(column).type) == "string"
    is_numeric = column.startswith(NUMBER_COLUMNS)
    if is_blank_row or rng.random() < 0.1:
        if is_blank_row and rng.random() < 0.15:
            return rng.choice(ZEROS) if is_numeric else None if is_string else 0
        return rng.choice(MISSING_VALUES) if is_string else None
    if column in VALUE_POOLS:
        return rng.choice(VALUE_POOLS[column])
    if not is_string:
        return rng.choice([0, 1])
    return rng.choice(NUMBERS if is_numeric else TIMES if "date" in column else TEXTS)


def _generate_edge_case_rows(rng: random.Random, table: str) -> list[dict]:
    # About half of the row numbers sort before the sample's rows and the rest far after, in random order.
    row_count = ROW_COUNTS.get(table, 30)
    row_numbers = rng.sample(
        [*range(-row_count, 0), *range(10**12, 10**12 + row_count)], row_count
    )
    rows = []
    for row_no in row_numbers:
        is_blank_row = rng.random() < 0.1
        row = {
            column: _generate_value(rng, table, column, is_blank_row)
            for column in SCHEMAS[table].names
        }
        rows.append(
            {
                **row,
                "row_no": row_no,
                "extracted_at": week_timestamp(rng.choice([0, 1, 2, 2.001, 3, 4, 9])),
            }
        )
    return (
        rows + rng.sample(rows, row_count // 10) if table.endswith("_updates") else rows
    )


def write_edge_case_source(sample_dir: Path, output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    tables = {
        table: pq.read_table(sample_dir / f"{table}.parquet").to_pylist()
        for table in SCHEMAS
    }
    for table in tables:
        if table != "raw_files":
            tables[table] += _generate_edge_case_rows(rng, table)
    table_file_pairs = [
        ("F_DOCREGL", "a.csv"),
        ("ODD/TABLE=1 %", "b.CSV"),
        ("ONLY_BACKUPS", "c.csv.bak"),
    ]
    files = [
        (table, file_name, content)
        for table, file_name in table_file_pairs
        for content in FILE_CONTENTS
    ]
    tables["raw_files"] += [
        dict(zip(SCHEMAS["raw_files"].names, (-n, *file)))
        for n, file in enumerate(files)
    ]
    return write_source(output_dir, **tables)
