"""Run a corpus processing job on a directory of tables."""

import argparse
import inspect
from collections.abc import Sequence

from tillhouse.jobs import discover_jobs
from tillhouse.llm import jobs
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local[*]"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(jobs).items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds documents.parquet or pages.parquet"
        )
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(options.master), options.data_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
