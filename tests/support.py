"""Helpers to build source folders and to compare results."""

from collections.abc import Collection
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerstar.plain_sql import render_query
from ledgerstar.sources.lake import Table

_LINE_COLUMNS = """dl_no do_domaine do_type do_piece do_date do_ref ct_num ar_ref ac_refclient af_reffourniss dl_design
    dl_piecebc dl_piecebl dl_datebc dl_datebl dl_datepl dl_qte dl_qtebc dl_prixunitaire dl_montantht"""
_HEADER_COLUMNS = """do_domaine do_type do_piece do_ref do_date do_datelivr int_catcompta ct_numpayeur int_expedit
    fnt_totalht fnt_totalhtnet fnt_montanttotaltaxes fnt_totalttc fnt_netapayer"""
_COLUMNS = {
    "f_docligne": f"row_no {_LINE_COLUMNS}",
    "f_docentete": f"row_no {_HEADER_COLUMNS}",
    "f_article": "row_no ar_ref ar_design ar_prixach fa_codefamille",
    "f_famille": "row_no fa_codefamille fa_central fa_intitule",
    "f_comptet": """row_no ct_num ct_type ct_intitule ct_numpayeur ct_siret ct_contact ct_adresse ct_complement
        ct_codepostal ct_ville ct_telephone ct_telecopie ct_commentaire""",
    "f_artfourniss": """row_no af_reffourniss ar_ref ct_num af_prixach af_prixachnouv af_dateapplication
        af_delaiappro af_principal""",
    "docligne_updates": f"row_no extracted_at {_LINE_COLUMNS}",
    "docentete_updates": f"row_no extracted_at {_HEADER_COLUMNS}",
    "comptet_updates": "row_no extracted_at ct_num ct_intitule ct_adresse ct_codepostal ct_ville ct_telephone",
    "raw_files": "file_id table_name file_name content",
}
_ARROW_TYPES = {
    **dict.fromkeys(("row_no", "dl_no", "file_id"), pa.int64()),
    **dict.fromkeys(("do_domaine", "do_type", "ct_type", "af_principal"), pa.int32()),
    "extracted_at": pa.timestamp("us"),
}
SCHEMAS = {
    table: pa.schema(
        [(column, _ARROW_TYPES.get(column, pa.string())) for column in columns.split()]
    )
    for table, columns in _COLUMNS.items()
}

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def week_timestamp(week: float) -> datetime:
    """Return the timestamp of the given week's extract."""
    return datetime(2025, 1, 5, 2) + timedelta(weeks=week)


def make_line(dl_no: int | None, **columns) -> dict:
    """Build a sales line that passes the staging filters."""
    return {"dl_no": dl_no, "do_domaine": 0, "ac_refclient": "R1", **columns}


def write_source(
    folder: Path, without: tuple[str, ...] = (), **tables: list[dict]
) -> str:
    """Write every source table not in ``without``. Tables default to empty, and rows are numbered in input order."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, schema in SCHEMAS.items():
        if table not in without:
            rows = [
                {schema.names[0]: row_no, **row}
                for row_no, row in enumerate(tables.get(table, []), 1)
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), folder / f"{table}.parquet"
            )
    return str(folder)


def _normalise_rows(rows) -> list[tuple]:
    rounded_rows = [
        tuple(float(f"{v:.14g}") if isinstance(v, float) else v for v in row)
        for row in rows
    ]
    return sorted(
        rounded_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted(df, *columns: str) -> list[tuple]:
    """Collect the rows of a DataFrame, sorted with nulls first."""
    return _normalise_rows((df.select(*columns) if columns else df).collect())


def _run_sql_with_types(
    query_name: str, source_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.execute(render_query(query_name))
        dtypes = [
            (column, str(dtype).lower().replace(" ", ""))
            for column, dtype, *_ in result.description
        ]
        return [
            (column, _SPARK_TYPES.get(dtype, dtype)) for column, dtype in dtypes
        ], _normalise_rows(result.fetchall())


def run_sql(query_name: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    """Run the named plain SQL query in DuckDB and return its column names and sorted rows."""
    dtypes, rows = _run_sql_with_types(query_name, source_dir)
    return [column for column, _ in dtypes], rows


def fetch_sql_records(query_name: str, source_dir: str) -> list[dict]:
    columns, rows = run_sql(query_name, source_dir)
    return [dict(zip(columns, row)) for row in rows]


def assert_matches_sql(df, query_name: str, source_dir: str) -> None:
    expected_dtypes, expected_rows = _run_sql_with_types(query_name, source_dir)
    assert df.dtypes == expected_dtypes
    assert collect_sorted(df) == expected_rows


def count_new_rows(table: Table, folders_before: Collection[str]) -> int:
    """Count the rows in the table's folders that are not in ``folders_before``."""
    new_folders = set(table.folders()) - set(folders_before)
    return sum(
        pq.read_metadata(file).num_rows
        for folder in new_folders
        for file in Path(folder).glob("*.parquet")
    )


def corrupt_parquet_files(folder: str | Path) -> None:
    """Truncate a folder's Parquet files so that reading them fails."""
    for file in Path(folder).glob("*.parquet"):
        file.write_bytes(file.read_bytes()[:40])


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, changed: dict[str, str]):
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in changed:
            spark.conf.unset(key)


@contextmanager
def failing_write(table: str):
    """Inject a write failure for the table whose path ends with ``table`` and assert that the block raises it."""
    original_publish = Table.publish

    def publish_or_fail(self, version):
        if self.path.endswith(f"/{table}"):
            raise OSError("made-up loss of the storage")
        original_publish(self, version)

    with patch.object(Table, "publish", publish_or_fail), pytest.raises(
        Exception, match="made-up loss"
    ):
        yield


def compute_expected_components(keys_by_node: dict) -> list[set]:
    """Compute the connected components of nodes linked by shared keys, using brute-force set merging."""
    components: list[tuple[set, set]] = []
    for node, keys in keys_by_node.items():
        overlapping = [
            component for component in components if not component[1].isdisjoint(keys)
        ]
        components = [
            component for component in components if component[1].isdisjoint(keys)
        ]
        components.append(
            (
                {node}.union(*(c[0] for c in overlapping)),
                set(keys).union(*(c[1] for c in overlapping)),
            )
        )
    return [nodes for nodes, _ in components]
