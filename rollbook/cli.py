"""Command-line interface: ``rollbook list``, ``rollbook describe <job>`` and ``rollbook run <job>``."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from dataclasses import is_dataclass, replace
from datetime import date
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from rollbook.functions.headings import REPORT_HEADINGS
from rollbook.jobs import JOBS, JOBS_BY_CATEGORY
from rollbook.plans.upkeep.archive import with_archive
from rollbook.session import build_session
from rollbook.settings import DEFAULTS, Settings
from rollbook.sources.book import Source, open_book
from rollbook.sources.extracts import FORMAT_OPTIONS, write_extract
from rollbook.sources.schemas import SCHEMAS

# Accepted value types for an option, keyed by the type of its default.
_ACCEPTED_TYPES = {
    bool: (bool,),
    int: (int,),
    float: (int, float),
    Decimal: (int, float),
    tuple: (list,),
}

# These jobs ingest data deliveries, so they read the input directory themselves.
_SELF_LOADING_JOBS = {
    job.__name__ for job in (*JOBS_BY_CATEGORY["Upkeep"], *JOBS_BY_CATEGORY["Streams"])
}


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, reading the value as TOML and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value


def _table(text: str) -> tuple[str, str]:
    table, qualified_name = text.split("=", 1)
    if table not in SCHEMAS:
        raise argparse.ArgumentTypeError(f"a loan book has no table {table}")
    return table, qualified_name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollbook", description="Loan-delinquency analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it does")
    describe = subparsers.add_parser(
        "describe", help="explain one job and show its options"
    )
    describe.add_argument("job", choices=JOBS, metavar="job")
    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("--input", help="the folder that holds the tables")
    run.add_argument("--database", help="instead, the catalog database that holds them")
    run.add_argument(
        "--table",
        type=_table,
        action="append",
        default=[],
        metavar="TABLE=NAME",
        help="the full catalog name of one table, such as loan_snapshot=dwh.portfolio",
    )
    run.add_argument(
        "--output", help="where a job that keeps tables or a model writes them"
    )
    run.add_argument(
        "--archive", help="read older rows from this output of archive_by_loan"
    )
    run.add_argument(
        "--settings", type=Path, help="a TOML file of dates, codes and thresholds"
    )
    run.add_argument(
        "--month", type=_month, metavar="YYYY-MM", help="report on this whole month"
    )
    run.add_argument(
        "--cutoff", type=date.fromisoformat, help="end the cure periods on this day"
    )
    run.add_argument(
        "--option",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one of the job's own keyword arguments, such as deliveries=1",
    )
    run.add_argument(
        "--save", help="a new folder for the result; else its first rows are shown"
    )
    run.add_argument(
        "--format", choices=FORMAT_OPTIONS, default="parquet", help="for --save"
    )
    run.add_argument(
        "--headings", action="store_true", help="give a report its Russian headings"
    )
    return parser


def _list_jobs() -> None:
    for category, jobs in JOBS_BY_CATEGORY.items():
        print(category)
        for job in jobs:
            print(f"  {job.__name__:28}{inspect.getdoc(job).splitlines()[0]}")


def _describe_job(job: str) -> None:
    print(inspect.getdoc(JOBS[job]), end="\n\n")
    for name, parameter in inspect.signature(JOBS[job]).parameters.items():
        if name in ("settings", "output"):
            print(f"  --{name}")
        elif parameter.kind is parameter.KEYWORD_ONLY:
            print(f"  --option {name}=...  (default: {parameter.default})")


def _coerce_argument(job: str, name: str, value: object) -> object:
    """Validate and coerce a job argument. A TOML table overrides fields of a dataclass default."""
    parameters = inspect.signature(JOBS[job]).parameters
    if name not in parameters or name in ("spark", "source"):
        raise ValueError(f"{job} takes no {name}")
    default = parameters[name].default
    if is_dataclass(default) and isinstance(value, dict):
        return replace(default, **value)
    if (
        type(default) in _ACCEPTED_TYPES
        and type(value) not in _ACCEPTED_TYPES[type(default)]
    ):
        raise ValueError(f"{name} must be a value like {default}")
    return value


def _build_job_arguments(args: argparse.Namespace) -> dict[str, object]:
    job_kwargs = dict(args.option)
    if args.output:
        job_kwargs["output"] = args.output
    if args.settings or args.month or args.cutoff:
        settings = DEFAULTS
        if args.settings:
            settings = Settings.from_toml(args.settings.read_text(encoding="utf-8"))
        if args.month:
            settings = replace(settings.for_month(args.month), labels_follow_month=True)
        job_kwargs["settings"] = (
            settings.with_cutoff(args.cutoff) if args.cutoff else settings
        )
    if args.headings and args.job not in REPORT_HEADINGS:
        job_kwargs["headings"] = True
    if bool(args.input) == bool(args.database or args.table):
        raise ValueError(
            "give either --input, or catalog names by --database and --table"
        )
    if not args.input and JOBS[args.job] in JOBS_BY_CATEGORY["Streams"]:
        raise ValueError(f"{args.job} watches the files of an --input folder")
    if args.archive and args.job in _SELF_LOADING_JOBS:
        raise ValueError(f"{args.job} reads the tables themselves, not an archive")
    return {
        name: _coerce_argument(args.job, name, value)
        for name, value in job_kwargs.items()
    }


def _open_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    """Open the job's input, validating schemas so missing columns fail instead of reading as null."""
    database_tables = {
        table: f"{args.database}.{table}" for table in SCHEMAS if args.database
    }
    source = args.input or database_tables | dict(args.table)
    if args.job in _SELF_LOADING_JOBS:
        return source
    book = open_book(spark, source, verify=True)
    return with_archive(spark, book, args.archive) if args.archive else book


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Invalid arguments and settings are rejected before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return
    if args.command == "describe":
        _describe_job(args.job)
        return
    try:
        job_kwargs = _build_job_arguments(args)
    except (OSError, TypeError, ValueError) as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    spark = build_session(f"rollbook {args.job}")
    result = JOBS[args.job](spark, _open_source(spark, args), **job_kwargs)
    if args.headings and args.job in REPORT_HEADINGS:
        result = result.withColumnsRenamed(
            REPORT_HEADINGS[args.job](job_kwargs.get("settings", DEFAULTS))
        )
    if args.save:
        write_extract(result, args.save, args.format)
    else:
        result.show(truncate=False)
