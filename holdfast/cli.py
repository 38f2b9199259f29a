"""The command line: list the jobs, run one, or query what they have stored."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from holdfast.catalog import JOBS, summary
from holdfast.session import build_session
from holdfast.sources.store import Store
from holdfast.sources.tables import SchemaError
from holdfast.streaming.runner import AVAILABLE_NOW, TriggerConfig


class CliUsageError(ValueError):
    """Raised when the arguments are invalid for the given job or directory."""


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.verbose:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("holdfast").setLevel(logging.INFO)
    try:
        options.command(options)
    except (CliUsageError, SchemaError, FileNotFoundError, AnalysisException) as exc:
        parser.exit(2, f"holdfast: {exc}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="holdfast", description=__doc__)
    parser.add_argument(
        "--verbose", action="store_true", help="log writes, commits and hot keys"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="show every job").set_defaults(
        command=_list_jobs
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: 20)"
    )
    output_parser.add_argument(
        "--save", metavar="FOLDER", help="write all rows to a new Parquet folder"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[output_parser], help="run one job"
    )
    run_parser.add_argument("job", help="a name that 'list' shows")
    run_parser.add_argument(
        "input", help="folder of the inputs, or of a built warehouse"
    )
    run_parser.add_argument(
        "--output", metavar="FOLDER", help="where the job keeps its tables"
    )
    run_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running, as in '1 minute'"
    )
    run_parser.add_argument(
        "--files-per-batch", type=int, metavar="N", help="limit a stream's batches"
    )
    run_parser.set_defaults(command=_run_job)

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="query stored tables and views"
    )
    sql_parser.add_argument("store", help="a folder that was given as --output")
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(command=_run_sql)

    unused_parser = subparsers.add_parser(
        "unused", help="show the folders that no table needs any more"
    )
    unused_parser.add_argument("store", help="a folder that was given as --output")
    unused_parser.set_defaults(command=_list_unused_folders)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    width = max(map(len, JOBS))
    for name in JOBS:
        print(f"{name:{width}}  {summary(name)}")


def _run_job(options: argparse.Namespace) -> None:
    if options.job not in JOBS:
        raise CliUsageError(
            f"there is no job {options.job}; 'holdfast list' shows them all"
        )
    job, job_kwargs = JOBS[options.job], {}
    job_params = inspect.signature(job).parameters
    if options.output:
        if "output_dir" not in job_params:
            raise CliUsageError(
                f"{options.job} keeps no tables; --save writes its result"
            )
        job_kwargs["output_dir"] = options.output
    if (
        trigger := TriggerConfig(options.files_per_batch, options.every)
    ) != AVAILABLE_NOW:
        if "pace" not in job_params:
            raise CliUsageError(f"{options.job} is not a stream")
        if trigger.every and not options.output:
            raise CliUsageError("a stream that keeps running needs --output")
        job_kwargs["pace"] = trigger
    _output_result(job(_get_or_create_session(), options.input, **job_kwargs), options)


def _run_sql(options: argparse.Namespace) -> None:
    snapshot = Store(_get_or_create_session(), options.store).snapshot()
    if not snapshot.names():
        raise CliUsageError(f"{options.store} holds no tables")
    snapshot.register()
    _output_result(snapshot.spark.sql(options.statement), options)


def _list_unused_folders(options: argparse.Namespace) -> None:
    for folder in Store(_get_or_create_session(), options.store).unused_folders():
        print(folder)


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=60)
