"""Command-line interface for the corpus jobs: ``python -m holdfast.llm JOB INPUT RESULT``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from holdfast.llm import jobs
from holdfast.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="holdfast.llm", description=jobs.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if (
            job.__module__ == jobs.__name__
            and "data_dir" in inspect.signature(job).parameters
        ):
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(job).splitlines()[0]
            )
            subparser.add_argument(
                "input", help="folder with documents, embeddings or pages"
            )
            subparser.add_argument(
                "result", help="a new folder for the job's rows, as Parquet"
            )
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.job(spark, args.input).write.parquet(args.result)


if __name__ == "__main__":
    main()
