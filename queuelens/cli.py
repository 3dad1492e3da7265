"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import SparkSession

from queuelens.jobs import JOBS
from queuelens.session import build_session
from queuelens.sources.jdbc import DatabaseTables
from queuelens.sources.tables import Warehouse

log = logging.getLogger(__name__)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


# Maps each job keyword argument to its command-line type converter and help text.
OPTIONS = {
    "as_of": (instant, "the instant to take as now"),
    "backup": (bool, "also append each saved measurement to the CSV backup"),
    "bins": (int, "number of bars"),
    "brands": (json.loads, "JSON object that gives each brand its keywords"),
    "corrections": (json.loads, "JSON object of ride names and their tiers"),
    "csv_folder": (str, "folder of backup files"),
    "csv_path": (str, "the filled-in tier template"),
    "day": (date.fromisoformat, "the schedule date to cover"),
    "days": (int, "days to look back"),
    "every_seconds": (int, "keep running, and look for new files this often"),
    "files_per_batch": (int, "most landed files in one batch"),
    "follow_only": (
        bool,
        "follow a collector that runs elsewhere, instead of running one",
    ),
    "fraction": (float, "share of rows to draw"),
    "fresh": (bool, "let the features include the newest wait"),
    "grace_minutes": (int, "how long after closing to wait for measurements"),
    "interval_seconds": (int, "least time between two kept polls of a park"),
    "json_path": (str, "the JSON list of park entries"),
    "limit": (int, "longest wait that isn't an outlier"),
    "minimum": (int, "measurements per ride that a report needs"),
    "model_folder": (str, "where the wait model is kept"),
    "park": (str, "the one park to cover"),
    "patience": (int, "boosting rounds without a better error after which to stop"),
    "per_tier": (int, "rides to rank in each tier"),
    "places": (int, "length of the ranking"),
    "ride_id": (str, "the one ride to cover"),
    "round_limit": (int, "most boosting rounds"),
    "sample_only": (bool, "study the sample without the source tables"),
    "sample_path": (str, "the published CSV sample"),
    "seed": (int, "seed of the sample"),
    "since": (date.fromisoformat, "first date to consider"),
    "size": (int, "rows in the sample"),
    "target": (instant, "the instant to predict"),
    "test_start": (instant, "where the test period begins"),
    "trees": (int, "trees in the forest"),
    "validation_start": (instant, "where the validation period begins"),
}


def _add_job_subparser(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job).replace("%", "%%")
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.add_argument(
        "--source", required=True, help="folder of the source tables"
    )
    subparser.add_argument(
        "--database",
        type=Path,
        help="JSON file with the JDBC url and properties of a database that holds source tables",
    )
    subparser.add_argument("--output", help="folder of stored changes and results")
    subparser.add_argument(
        "--until", type=instant, help="read no later measurements in a batch job"
    )
    subparser.add_argument(
        "--save", help="new Parquet folder for the result, instead of showing it"
    )
    for keyword, parameter in inspect.signature(job).parameters.items():
        if keyword not in OPTIONS:
            continue
        converter, help_text = OPTIONS[keyword]
        kwargs = {"action": "store_true"} if converter is bool else {"type": converter}
        default_hint = f" (default: {parameter.default})" if parameter.default else ""
        flag = "--" + keyword.replace("_", "-")
        subparser.add_argument(
            flag, default=argparse.SUPPRESS, help=help_text + default_hint, **kwargs
        )


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the job name and its options."""
    parser = argparse.ArgumentParser(
        "queuelens", description="Run a wait-time job on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit doesn't set one"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_job_subparser(subparsers, name, job)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected in `args`. With `--output`, the job also reads changes stored there."""
    options = {name: value for name, value in vars(args).items() if name in OPTIONS}
    job, source = JOBS[args.job], args.source
    if args.database:
        properties = json.loads(args.database.read_text(encoding="utf-8"))
        source = DatabaseTables(spark, source, properties.pop("url"), properties)
    if args.output or args.until:
        source = Warehouse(spark, source, args.output, args.until)
    if not args.output and "output" in inspect.signature(job).parameters:
        log.warning(
            "Without --output, the tables and models that %s stores won't last.",
            args.job,
        )
    result = job(spark, source, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(50, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("queuelens").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        run(spark, args)
