from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerstar.errors import MissingTableError
from ledgerstar.sources.lake import Lake, Partitioning
from ledgerstar.sources.literals import create_literal_df
from ledgerstar.sources.scratch import get_checkpoint_dir
from tests.support import collect_sorted

SCHEMA = "kind string, n int"


@pytest.fixture
def zone(spark, lake_dir):
    return Lake(spark, lake_dir).marts


def test_missing_table_error_includes_table_name(zone):
    with pytest.raises(MissingTableError, match="table orders not found"):
        zone.read("orders")


def test_failed_write_leaves_table_unchanged(spark, zone):
    zone.write("t", spark.range(3))
    for name in ("t", "never_complete"):
        with pytest.raises(Exception, match="lost"):
            zone.write(
                name,
                spark.range(0, 100, numPartitions=4).selectExpr(
                    "IF(id = 99, raise_error('lost'), id) AS id"
                ),
            )
    assert collect_sorted(zone.read("t")) == [(0,), (1,), (2,)]
    assert zone.names() == ["t"]


def test_table_can_be_overwritten_with_rows_read_from_itself(spark, zone):
    before_df = zone.write("t", spark.range(2))
    after_df = zone.write("t", before_df.selectExpr("id + 10 AS id"))
    assert (collect_sorted(before_df), collect_sorted(after_df)) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )


def test_partition_overwrite_preserves_other_partitions(spark, zone):
    table = zone.table("t", Partitioning("kind"))
    table.replace(
        create_literal_df(
            spark, [("a/../b", 1), ("gone", 2), (None, 3), ("kept", 4)], SCHEMA
        )
    )
    folders_before = set(table.folders())
    updates_df = create_literal_df(spark, [("a/../b", 5), (None, 6)], SCHEMA)
    table.replace(updates_df, [*table.partitions_of(updates_df), "gone"])
    assert collect_sorted(table.read()) == [(None, 6), ("a/../b", 5), ("kept", 4)]
    assert collect_sorted(table.read(["a/../b"])) == [("a/../b", 5)]
    assert len(folders_before & set(table.folders())) == 1


def test_append_with_same_tag_is_idempotent(spark, zone):
    for tag in (0, 0, 1, 1):
        zone.table("t").append(spark.range(1), tag=tag)
    assert zone.read("t").count() == 2


def test_default_lake_root_is_under_checkpoint_dir(spark):
    assert Lake(spark).root.startswith(get_checkpoint_dir(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_upserts_are_merged_on_read_until_compaction(spark, zone):
    table = zone.table("t", Partitioning("n DIV 10"))
    table.replace(
        create_literal_df(spark, [("old", 1), ("old", 2), ("old", 11)], SCHEMA),
        notes={"load_no": 4},
    )
    unchanged_folders = [folder for folder in table.folders() if folder.endswith("=1")]
    table.amend(create_literal_df(spark, [("newer", 1), ("added", 21)], SCHEMA), ["n"])
    table.amend(create_literal_df(spark, [(None, 1)], SCHEMA), ["n"])
    expected = [(None, 1), ("added", 21), ("old", 2), ("old", 11)]
    assert collect_sorted(table.read()) == expected
    assert collect_sorted(table.read(["0"])) == [(None, 1), ("old", 2)]

    reopened_table = zone.table("t")
    for _ in range(2):
        reopened_table.compact()
        assert (collect_sorted(table.read()), table.size()[0], table.notes) == (
            expected,
            3,
            {"load_no": 4},
        )
        assert (table.version, table.revision) == (4, 3)
    assert set(unchanged_folders) < set(table.folders())


def test_run_deletes_only_its_own_superseded_folders(spark, zone, lake_dir):
    zone.write("t", spark.range(1))
    previous_run_folders = zone.table("t").folders()
    table = Lake(spark, lake_dir).marts.table("t")
    table.replace(spark.range(2))
    (current_run_folder,) = table.folders()
    table.replace(spark.range(3))
    assert table.release() == previous_run_folders
    assert (
        Path(*previous_run_folders).exists() and not Path(current_run_folder).exists()
    )
    assert table.read().count() == 3
