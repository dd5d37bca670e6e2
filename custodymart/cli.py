"""Run the jobs of the detention-records mart, or query a published mart."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from custodymart.catalog import discover_jobs
from custodymart.plans.mart.build import Mart
from custodymart.plans.mart.comparison import compare_marts
from custodymart.session import build_session, temporary_scratch

# Job-specific options. Maps each parameter name to (flag, type, metavar, help text).
JOB_OPTIONS = {
    "out_dir": (
        "--out",
        str,
        "FOLDER",
        "where the job keeps its tables (default: a scratch folder)",
    ),
    "manifest_file": (
        "--manifest",
        str,
        "FILE",
        "a JSON file that says where sources lie and how to read them",
    ),
    "files_dir": (
        "--files",
        str,
        "FOLDER",
        "load the files in this folder instead of the landed_files table",
    ),
    "inbox_dir": (
        "--inbox",
        str,
        "FOLDER",
        "stream the files that arrive here instead of replaying the tables",
    ),
    "release_dir": (
        "--release",
        str,
        "FOLDER",
        "apply only the detention_stints in this folder, once",
    ),
    "as_of": (
        "--as-of",
        datetime.fromisoformat,
        "TIME",
        "use only the rows published up to this time",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")
    elif args.command == "sql":
        _write_or_show(lambda spark: Mart(spark, args.mart).sql(args.statement), args)
    elif args.command == "storage":
        _write_or_show(lambda spark: Mart(spark, args.mart).storage(), args)
    elif args.command == "compare":
        _write_or_show(
            lambda spark: compare_marts(
                Mart(spark, args.old), Mart(spark, args.new), args.out
            ),
            args,
        )
    else:
        job = discover_jobs().get(args.job) or parser.error(
            f"there is no job {args.job!r}; see the list command"
        )
        job_kwargs = {
            name: value for name in JOB_OPTIONS if (value := getattr(args, name))
        }
        for name in job_kwargs.keys() - inspect.signature(job).parameters.keys():
            parser.error(f"{args.job} does not take {JOB_OPTIONS[name][0]}")
        _write_or_show(lambda spark: job(spark, args.data, **job_kwargs), args)


def _write_or_show(
    build_df: Callable[[SparkSession], DataFrame], args: argparse.Namespace
) -> None:
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("custodymart").setLevel(logging.INFO)
    spark = build_session()
    with temporary_scratch(spark):
        if args.save:
            build_df(spark).write.parquet(args.save)
        else:
            build_df(spark).show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows to print (default 20)",
    )
    output_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new folder as Parquet",
    )

    parser = argparse.ArgumentParser(prog="custodymart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser(
        "run", parents=[output_parser], help="run one job"
    )
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the folder of source tables"
    )
    for name, (flag, arg_type, metavar, help_text) in JOB_OPTIONS.items():
        run_parser.add_argument(
            flag, dest=name, type=arg_type, metavar=metavar, help=help_text
        )
    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="query a published mart"
    )
    sql_parser.add_argument("statement")
    storage_parser = subparsers.add_parser(
        "storage",
        parents=[output_parser],
        help="list a mart's builds, and which are replaced",
    )
    for subparser in (sql_parser, storage_parser):
        subparser.add_argument(
            "--mart",
            required=True,
            metavar="FOLDER",
            help="the --out folder of build_mart",
        )
    compare_parser = subparsers.add_parser(
        "compare",
        parents=[output_parser],
        help="compare two published marts row by row",
    )
    compare_parser.add_argument("old")
    compare_parser.add_argument("new")
    compare_parser.add_argument(
        "--out", metavar="FOLDER", help="where to keep the rows that differ"
    )
    return parser
