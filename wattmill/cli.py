"""Command-line interface: `run` and `update` publish the reports, and each named job has its own subcommand."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import get_args, get_type_hints

from pyspark.sql import SparkSession

from wattmill.jobs.batch import run_batch
from wattmill.jobs.incremental import run_increment
from wattmill.plans.catalogue import all_jobs
from wattmill.session import build_session
from wattmill.sinks.lake import Lake
from wattmill.sources.database import Database

log = logging.getLogger(__name__)

_RUN_COMMANDS = {
    "run": (
        run_batch,
        "Load all reading files in a folder and publish the four reports.",
    ),
    "update": (
        run_increment,
        "Load only the new and changed files, and refresh the days of the reports they touch.",
    ),
}
_ARGUMENT_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Exceptions propagate so that the process exits with a non-zero status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wattmill").setLevel(logging.INFO)
    command = options.pop("command")
    spark = spark or build_session(f"wattmill {command}")
    if command in _RUN_COMMANDS:
        run_pipeline, _ = _RUN_COMMANDS[command]
        reference = _resolve_reference_source(
            options.pop("reference"), options.pop("jdbc_properties")
        )
        _log_quarantine(run_pipeline(spark, reference=reference, **options))
        return
    output_path = options.pop("save_to")
    result_df = all_jobs()[command](spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wattmill", description="Analytics for half-hourly smart-meter data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (_, description) in _RUN_COMMANDS.items():
        _add_run_options(
            subparsers.add_parser(name, help=description, description=description)
        )
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        _add_job_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--files", required=True, help="folder of JSON reading files")
    parser.add_argument(
        "--reference", required=True, help="JDBC URL or folder of Parquet tables"
    )
    parser.add_argument(
        "--jdbc-properties",
        type=Path,
        help="JSON file of connection properties, such as the login",
    )
    parser.add_argument(
        "--output-dir",
        required=True,
        help="folder for the reports, the ledger and the quarantine",
    )
    parser.add_argument(
        "--snapshot-day",
        required=True,
        type=date.fromisoformat,
        help="day of the active agreements",
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add the common job options, plus one for each keyword-only parameter of `job` that has a default."""
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument(
        "--save-to",
        help="new folder for the result; without it, its first rows are shown",
    )
    hints = get_type_hints(job)
    for name, default in (job.__kwdefaults__ or {}).items():
        param_type = next(iter(get_args(hints[name])), hints[name])
        option = "--" + name.replace("_", "-")
        parser.add_argument(
            option,
            type=_ARGUMENT_PARSERS.get(param_type, param_type),
            default=default,
            help="default: %(default)s",
        )


def _resolve_reference_source(
    location: str, properties_path: Path | None
) -> Database | str:
    if not location.startswith("jdbc:"):
        return location
    return Database(
        location, json.loads(properties_path.read_text()) if properties_path else {}
    )


def _log_quarantine(lake: Lake) -> None:
    for table in (lake.rejected_files, lake.failed_rows, lake.malformed_agreements):
        if count := table.read().count():
            log.warning("%d entries in %s", count, table.path)
