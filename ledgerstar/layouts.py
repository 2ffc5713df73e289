"""Schema metadata and cleaning rules for the ERP tables.

Almost all exported columns are strings. A layout declares which of them hold numbers or timestamps,
and which columns are required. Every table also has ``row_no``, the row's position in its export;
incremental extracts add ``extracted_at``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

LINES = "f_docligne"
HEADERS = "f_docentete"
ARTICLES = "f_article"
FAMILIES = "f_famille"
ACCOUNTS = "f_comptet"
CATALOGUE = "f_artfourniss"
LINE_UPDATES = "docligne_updates"
HEADER_UPDATES = "docentete_updates"
ACCOUNT_UPDATES = "comptet_updates"
RAW_FILES = "raw_files"

# Glob that selects the ERP tables and excludes anything else in the same directory.
TABLE_PATTERN = "f_*"

METADATA_COLUMNS = {"row_no": "bigint", "extracted_at": "timestamp_ntz"}


@dataclass(frozen=True)
class TableLayout:
    """Cleaning rules for one table. Tables without a layout are treated as all strings.

    ``integers``: columns already exported as integers, mapped to their types.
    ``readings``: string columns to parse as ``number``, ``integer`` or ``time``.
    ``stored_typed``: whether staging stores the parsed values or keeps the strings.
    ``needs_any``: a row is dropped if all of these columns are missing.
    ``delivery_note``: the delivery note column and the description column used to backfill it.
    """

    integers: Mapping[str, str] = field(default_factory=dict)
    readings: Mapping[str, str] = field(default_factory=dict)
    stored_typed: bool = False
    needs_any: tuple[str, ...] = ()
    delivery_note: tuple[str, ...] = ()


_LINE_LAYOUT = TableLayout(
    integers={"dl_no": "bigint", "do_domaine": "int", "do_type": "int"},
    readings={
        "do_date": "time",
        "dl_datebc": "time",
        "dl_datebl": "time",
        "dl_datepl": "time",
        "dl_qte": "number",
        "dl_qtebc": "integer",
        "dl_prixunitaire": "number",
        "dl_montantht": "number",
    },
    stored_typed=True,
    needs_any=("ac_refclient", "af_reffourniss"),
    delivery_note=("dl_piecebl", "dl_design"),
)

_HEADER_LAYOUT = TableLayout(
    integers={"do_domaine": "int", "do_type": "int"},
    readings={
        "do_date": "time",
        "do_datelivr": "time",
        "fnt_totalht": "number",
        "fnt_totalhtnet": "number",
        "fnt_montanttotaltaxes": "number",
        "fnt_totalttc": "number",
        "fnt_netapayer": "number",
    },
    stored_typed=True,
)

LAYOUTS = {
    LINES: _LINE_LAYOUT,
    LINE_UPDATES: _LINE_LAYOUT,
    HEADERS: _HEADER_LAYOUT,
    HEADER_UPDATES: _HEADER_LAYOUT,
    ARTICLES: TableLayout(readings={"ar_prixach": "number"}),
    ACCOUNTS: TableLayout(integers={"ct_type": "int"}),
    CATALOGUE: TableLayout(
        integers={"af_principal": "int"},
        readings={
            "af_prixach": "number",
            "af_prixachnouv": "number",
            "af_dateapplication": "time",
            "af_delaiappro": "number",
        },
        needs_any=("af_reffourniss",),
    ),
}

# The values of do_domaine.
SALES_DOMAIN = 0
PURCHASE_DOMAIN = 1


def get_layout(table: str) -> TableLayout:
    return LAYOUTS.get(table, TableLayout())
