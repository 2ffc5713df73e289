"""Test loads, backups and compactions as separate CLI runs against the same persisted warehouse."""

from pathlib import Path

import pytest

from ledgerstar.cli import main
from ledgerstar.plans.warehouse.upkeep import get_warehouse_tables
from ledgerstar.sources.lake import Lake
from tests.support import corrupt_parquet_files, make_line, collect_sorted


@pytest.fixture
def lake(spark, lake_dir):
    return Lake(spark, lake_dir)


def snapshot_warehouse(lake: Lake) -> dict:
    return {
        name: collect_sorted(table.read())
        for name, table in get_warehouse_tables(lake).items()
    }


def test_restore_rejects_incomplete_backup(spark, lake, tmp_path, capsys, caplog):
    lake.warehouse("ventes").write("a", spark.range(1))
    lake.warehouse("ventes").write("b", spark.range(1))
    assert main(["restore", "--lake", lake.root, "--backup", str(tmp_path)]) == 1
    assert "no finished backup" in caplog.text

    assert main(["backup", "--lake", lake.root, "--into", str(tmp_path)]) == 0
    backup_dir = capsys.readouterr().out.strip()
    lake.warehouse("ventes").write("a", spark.range(2))
    corrupt_parquet_files(
        Path(*Lake(spark, backup_dir).warehouse("ventes").table("b").folders())
    )
    assert main(["restore", "--lake", lake.root, "--backup", backup_dir]) == 1
    assert "lacks rows of ventes.b" in caplog.text
    assert snapshot_warehouse(lake) == {"ventes.a": [(0,), (1,)], "ventes.b": [(0,)]}
