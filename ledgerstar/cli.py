"""Command-line interface to list jobs, run a job, run the full ETL or maintain a loaded lake."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from ledgerstar.errors import IncompleteBackupError, MissingTableError, StageError
from ledgerstar.jobs import JOBS
from ledgerstar.layouts import TABLE_PATTERN
from ledgerstar.plans.etl.deliveries import load_delivery
from ledgerstar.plans.etl.journal import Journal
from ledgerstar.plans.etl.run import PHASES, EtlRun
from ledgerstar.plans.warehouse.database import DatabaseWarehouse
from ledgerstar.plans.warehouse.upkeep import back_up, compact, restore
from ledgerstar.session import build_session
from ledgerstar.sources.exports import ExportFolder
from ledgerstar.sources.formats import LAKE_OPTIONS, write_files
from ledgerstar.sources.jdbc import Database
from ledgerstar.sources.lake import Lake

log = logging.getLogger(__name__)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerstar", description="From raw ERP exports to a loaded warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    job_parser = subparsers.add_parser("job", help="run one job")
    job_parser.add_argument("name", choices=JOBS, metavar="NAME")
    job_parser.add_argument(
        "--source", required=True, help="folder with the exported tables"
    )
    job_parser.add_argument("--lake", help="where a job that stores tables keeps them")
    job_parser.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    job_parser.add_argument(
        "--format",
        choices=LAKE_OPTIONS,
        default="parquet",
        help="file format of the output",
    )
    job_parser.add_argument(
        "--options",
        type=json.loads,
        default={},
        help="the job's other arguments, as a JSON object",
    )

    etl_parser = subparsers.add_parser("etl", help="extract, transform and load")
    etl_parser.add_argument(
        "--lake",
        required=True,
        help="root of the raw, staging, star and warehouse zones",
    )
    source_group = etl_parser.add_mutually_exclusive_group()
    source_group.add_argument("--source", help="folder with the exported tables")
    source_group.add_argument(
        "--source-database",
        type=Path,
        help="JSON file with url and, if needed, properties and schema",
    )
    etl_parser.add_argument(
        "--tables",
        default=TABLE_PATTERN,
        help="which tables of the source folder to take: %(default)s",
    )
    etl_parser.add_argument(
        "--target-database",
        type=Path,
        help="such a file for the warehouse; by default it is in the lake",
    )
    etl_parser.add_argument(
        "--only",
        choices=PHASES,
        action="append",
        help="run just this phase; may be repeated",
    )
    etl_parser.add_argument(
        "--run-id", help="name of the run; give it again to resume after a stop"
    )

    def add_lake_command(name: str, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "--lake", required=True, help="root of a lake that a full run has filled"
        )
        return subparser

    deliver_parser = add_lake_command(
        "deliver", "apply one delivery of extracts to the warehouse"
    )
    deliver_parser.add_argument(
        "--source", required=True, help="folder with the delivery's three tables"
    )
    deliver_parser.add_argument(
        "--load-no", type=int, help="number of the load; by default the next"
    )
    add_lake_command("compact", "fold changes and appended files into their tables")
    add_lake_command("backup", "copy the warehouse").add_argument(
        "--into", required=True, help="folder for dated backups"
    )
    add_lake_command("restore", "put a backup back").add_argument(
        "--backup", required=True, help="one dated backup"
    )
    return parser


def _load_database(spark: SparkSession, config_path: Path) -> Database:
    return Database(spark, **json.loads(config_path.read_text()))


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job, options = JOBS[args.name], dict(args.options)
    if "lake_dir" in inspect.signature(job).parameters:
        options["lake_dir"] = args.lake
    result_df = job(spark, args.source, **options)
    if args.output:
        write_files(result_df, args.output, args.format)
    else:
        result_df.show(truncate=40)


def _run_etl(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lake(spark, args.lake)
    source = None
    warehouse = None
    if args.source:
        source = ExportFolder(spark, args.source, args.tables)
    if args.source_database:
        source = _load_database(spark, args.source_database)
    if args.target_database:
        warehouse = DatabaseWarehouse(_load_database(spark, args.target_database))
    EtlRun(lake, Journal(lake, args.run_id)).run(source, args.only or PHASES, warehouse)


def _run_lake_command(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lake(spark, args.lake)
    match args.command:
        case "deliver":
            load_delivery(lake, ExportFolder(spark, args.source), args.load_no).show(
                truncate=40
            )
        case "compact":
            compact(lake).show(100, truncate=40)
        case "backup":
            print(back_up(lake, args.into))
        case "restore":
            restore(lake, args.backup)


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    if (
        args.command == "etl"
        and "extraction" in (args.only or PHASES)
        and not (args.source or args.source_database)
    ):
        parser.error("the extraction needs --source or --source-database")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerstar").setLevel(logging.INFO)
    try:
        {"job": _run_job, "etl": _run_etl}.get(args.command, _run_lake_command)(
            build_session(), args
        )
    except (IncompleteBackupError, MissingTableError, StageError) as error:
        log.error("%s", error)
        return 1
    return 0
