import pytest

from ledgerstar.cli import main
from ledgerstar.errors import StageError
from ledgerstar.plans.etl.run import transform_run
from ledgerstar.sources.lake import Lake
from tests.support import make_line, collect_sorted, write_source


@pytest.fixture(scope="module")
def loaded_lake(spark, small_source, tmp_path_factory) -> Lake:
    """Populate a lake by running each ETL phase separately through the CLI."""
    root = str(tmp_path_factory.mktemp("lake"))
    assert (
        main(["etl", "--lake", root, "--source", small_source, "--only", "extraction"])
        == 0
    )
    assert main(["etl", "--lake", root, "--only", "transformation"]) == 0
    assert main(["etl", "--lake", root, "--only", "load"]) == 0
    return Lake(spark, root)


def test_sales_are_built_when_purchases_input_is_missing(spark, tmp_path, lake_dir):
    source = write_source(
        tmp_path / "erp", without=("f_docentete",), f_docligne=[make_line(1)]
    )
    with pytest.raises(
        StageError, match="wide.achats failed: table f_docentete not found"
    ):
        transform_run(spark, source, lake_dir)
    assert collect_sorted(
        Lake(spark, lake_dir).star("ventes").read("fact_ventes"),
        "dl_no",
        "dim_client_id",
    ) == [(1, 1)]


@pytest.mark.parametrize(
    ("phase", "missing"), [("transformation", "f_docligne"), ("load", "fact_ventes")]
)
def test_phase_reports_missing_input_table(spark, lake_dir, caplog, phase, missing):
    assert main(["etl", "--lake", lake_dir, "--only", phase]) == 1
    assert f"table {missing} not found" in caplog.text


def test_cli_lists_and_runs_jobs(spark, small_source, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "top_articles_per_customer" in capsys.readouterr().out
    output = str(tmp_path / "result")
    options = ["--source", small_source, "--options", '{"top": 1}', "--output", output]
    assert main(["job", "top_articles_per_customer", *options]) == 0
    assert set(collect_sorted(spark.read.parquet(output), "rank_no")) == {(1,)}
