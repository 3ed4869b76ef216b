"""A retail medallion pipeline (bronze, silver, gold) on Spark, with data quality checks, reports and streaming jobs."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import STREAMS, TOPICS, Job, all_jobs, discover_jobs
from tillhouse.plans.medallion import STAGES, run_medallion
from tillhouse.plans.run import now
from tillhouse.session import build_session
from tillhouse.sources.catalog import refresh_views
from tillhouse.sources.lake import Lake
from tillhouse.sources.landing import landing_status, write_landing
from tillhouse.sources.synthetic import TableSizes, generate_exports


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return options.command(options) or 0


def _generate(options: argparse.Namespace) -> None:
    """Generate synthetic CSV exports with typical data quality issues in a new landing directory."""
    spark = _create_session(options)
    sizes = TableSizes(
        **{
            field.name: getattr(options, field.name)
            for field in dataclasses.fields(TableSizes)
        }
    )
    write_landing(
        spark,
        generate_exports(spark, sizes, seed=options.seed, today=options.today),
        options.landing,
    )


def _precheck(options: argparse.Namespace) -> int:
    """Check that all seven landing tables exist, have the expected header and are non-empty; fail otherwise."""
    statuses = landing_status(_create_session(options), options.landing)
    print(json.dumps(statuses, indent=2))
    return 0 if set(statuses.values()) == {"ok"} else 1


def _run(options: argparse.Namespace) -> None:
    """Process landing CSV files through the bronze, history, silver and gold stages, and print a run report."""
    lake = Lake(_create_session(options), options.lake)
    run_kwargs = {
        name: getattr(options, name) for name in ("stages", "strict", "catalog_prefix")
    }
    report = run_medallion(options.landing, lake, options.run_time, **run_kwargs)
    print(
        json.dumps(
            {"run_time": options.run_time.isoformat(), **dataclasses.asdict(report)},
            indent=2,
            default=str,
        )
    )


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL query against a lake, with each table registered as a view such as gold_fct_orders."""
    spark = _create_session(options)
    Lake(spark, options.lake).create_views()
    _output_result(spark.sql(options.statement), options)


def _list_jobs(options: argparse.Namespace) -> None:
    """List the available jobs with their descriptions."""
    for topic, modules in TOPICS.items():
        print(
            topic,
            *(
                f"  {name:30}{_get_doc_summary(job)}"
                for name, job in discover_jobs(*modules).items()
            ),
            "",
            sep="\n",
        )


def _run_job(options: argparse.Namespace) -> None:
    """Run a job on a directory of Parquet exports, or on a published lake if the job does not need raw files."""
    job_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(options.job)
    }
    _output_result(
        options.job(_create_session(options), options.data_dir, **job_kwargs), options
    )


def _run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job that updates lake tables as Parquet files arrive in an inbox directory."""
    job = STREAMS[options.name](
        Lake(_create_session(options), options.lake), options.inbox
    )
    job.run(options.every, options.catalog_prefix)


def _compact(options: argparse.Namespace) -> None:
    """Compact the small files that streaming jobs have appended to a lake. Stop the streams first."""
    lake = Lake(_create_session(options), options.lake)
    for table in lake.tables():
        refresh_views(lake, [table.compact()])


def _list_unused_folders(options: argparse.Namespace) -> None:
    """List lake directories that are no longer referenced by any table. Nothing is deleted."""
    for folder in Lake(_create_session(options), options.lake).unused_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local[*]"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    generate = add_command("generate", _generate, "landing")
    generate.add_argument("--seed", type=int, default=42)
    generate.add_argument(
        "--today",
        type=date.fromisoformat,
        default=now().date(),
        help="the day of the export",
    )
    for field in dataclasses.fields(TableSizes):
        generate.add_argument(
            _to_flag(field.name),
            type=int,
            default=field.default,
            help="rows (default: %(default)s)",
        )

    add_command("precheck", _precheck, "landing")
    run = add_command("run", _run, "landing", "lake")
    run.add_argument(
        "--run-time",
        type=_parse_utc_time,
        default=now(),
        help="give that of a stopped run to continue it",
    )
    run.add_argument(
        "--stages",
        nargs="+",
        choices=STAGES,
        default=list(STAGES),
        help="by default all",
    )
    run.add_argument(
        "--strict",
        action="store_true",
        help="fail if the order fact breaks an invariant",
    )

    _add_output_options(add_command("sql", _sql, "lake", "statement"))
    add_command("list", _list_jobs)
    job_subparsers = add_command("job", _run_job).add_subparsers(
        required=True, metavar="NAME"
    )
    for name, job in all_jobs().items():
        _add_job_options(
            job_subparsers.add_parser(
                name, help=_get_doc_summary(job), description=job.__doc__
            ),
            job,
        )

    stream = add_command("stream", _run_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("inbox")
    stream.add_argument("lake")
    stream.add_argument(
        "--every",
        help="keep running at an interval such as '5 minutes'; by default stop when drained",
    )
    for subparser in (run, stream):
        subparser.add_argument(
            "--catalog-prefix",
            default="",
            help="put before the namespaces bronze, silver and gold",
        )
    add_command("compact", _compact, "lake")
    add_command("unused", _list_unused_folders, "lake")
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each job parameter, inferring its type from the default value."""
    parser.set_defaults(job=job)
    parser.add_argument("data_dir")
    kwargs_by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        date: {"type": date.fromisoformat},
        tuple: {"nargs": "*"},
        type(None): {},
    }
    for parameter in _get_job_parameters(job):
        kwargs = kwargs_by_type.get(
            type(parameter.default), {"type": type(parameter.default)}
        )
        parser.add_argument(
            _to_flag(parameter.name),
            default=parameter.default,
            help="default: %(default)s",
            **kwargs,
        )
    _add_output_options(parser)


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result as Parquet into a new folder",
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print if it is not saved",
    )


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=40)


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _get_doc_summary(function) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
