"""Command line: ``python -m ladle list`` and ``python -m ladle run JOB SOURCE [OUTPUT_DIR]``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ladle.jobs import Job, all_jobs, stores_tables
from ladle.session import build_session
from ladle.sources.schemas import SchemaError
from ladle.sources.stored import OutputFolder
from ladle.sources.tables import Source


def run_job(
    spark: SparkSession,
    job: Job,
    source: Source,
    output_dir: str | None,
    **options: object,
) -> DataFrame:
    """Run a job, saving its result to ``output_dir`` (if set) unless it writes its own tables."""
    if stores_tables(job):
        return job(spark, source, output_dir=output_dir, **options)
    result = job(spark, source, **options)
    if output_dir is None:
        return result
    return OutputFolder(spark, output_dir).table(job.__name__).write(result)


def _option(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ladle", description="Analytics for a meal-kit shop."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser(
        "run", help="run a job and show the first rows of its result"
    )
    run_parser.add_argument("job", help="a name from 'ladle list'")
    run_parser.add_argument(
        "source", help="folder of <table>.parquet, or catalog:<database>"
    )
    run_parser.add_argument(
        "output_dir", nargs="?", help="folder for the stored tables"
    )
    run_parser.add_argument(
        "--set",
        dest="options",
        type=_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job; the value is JSON or plain text",
    )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """List or run jobs from ``jobs``, which defaults to all of the shop's jobs."""
    parser, jobs = _build_parser(), jobs or all_jobs()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")
        return

    if args.job not in jobs:
        parser.error(f"no job named {args.job}; see 'ladle list'")
    job, options = jobs[args.job], dict(args.options)
    valid_options = set(inspect.signature(job).parameters) - {
        "spark",
        "source",
        "output_dir",
    }
    if unknown := sorted(set(options) - valid_options):
        parser.error(
            f"{args.job} has no parameter {unknown[0]}; it takes {sorted(valid_options)}"
        )
    try:
        run_job(build_session(), job, args.source, args.output_dir, **options).show(
            truncate=40
        )
    except (SchemaError, FileNotFoundError) as error:
        parser.exit(1, f"ladle: {error}\n")


if __name__ == "__main__":
    main()
