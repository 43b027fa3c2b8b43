"""The command line: ``python -m creditloom JOB --data-dir ... --output-dir ...``.

A job's options are the parameters of its function.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.catalog import BATCH_JOBS, CATALOG_JOBS, REPLAYS, STREAMS
from creditloom.model.release import Release
from creditloom.session import start_session
from creditloom.sources.registry import resolve_release
from creditloom.sources.store import StoredTable

_JOBS = {job.__name__: job for job in (*BATCH_JOBS, *CATALOG_JOBS, *STREAMS, *REPLAYS)}
_PARSERS = {date: date.fromisoformat, int: int, float: float}
_HELP = {
    "data_dir": "folder with the warehouse tables",
    "output_dir": "folder for the tables that the job writes",
    "checkpoint_dir": "folder in which the stream keeps its progress",
    "release": "code in the warehouse's registry, or folder of saved releases; default: the latest",
    "interval": "such as '1 minute'; default: work off the files that are there and stop",
}


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    if annotation is bool:
        subparser.add_argument(flag, action="store_true")
        return
    has_default = parameter.default is not parameter.empty
    is_tuple = typing.get_origin(annotation) is tuple
    display_default = (
        " ".join(map(str, parameter.default)) if is_tuple else parameter.default
    )
    subparser.add_argument(
        flag,
        type=_PARSERS.get(
            typing.get_args(annotation)[0] if is_tuple else annotation, str
        ),
        nargs="+" if is_tuple else None,
        # A job's default output folder is temporary and is removed when the process exits.
        required=parameter.name == "output_dir"
        or not (has_default or annotation is Release),
        default=parameter.default if has_default else None,
        help=_HELP.get(
            parameter.name, f"default: {display_default}" if has_default else None
        ),
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("creditloom", description="Run one job or stream.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in _JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _, *parameters = inspect.signature(job).parameters.values()
        parameter_names = {parameter.name for parameter in parameters}
        for parameter in parameters:
            _add_option(subparser, parameter)
        if "release" in parameter_names and "data_dir" not in parameter_names:
            subparser.add_argument("--data-dir", required=True, help=_HELP["data_dir"])
        if "output_dir" not in parameter_names:
            subparser.add_argument(
                "--output-dir", help="store the result here instead of showing it"
            )
    return parser


def run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = _JOBS[options.job]
    _, *parameters = inspect.signature(job).parameters.values()
    job_kwargs = {
        parameter.name: getattr(options, parameter.name) for parameter in parameters
    }
    if any(parameter.annotation is Release for parameter in parameters):
        job_kwargs["release"] = resolve_release(
            spark, options.data_dir, options.release
        )
    result = job(spark, **job_kwargs)
    if not isinstance(result, DataFrame):
        result.awaitTermination()
    elif options.output_dir is None:
        result.show(truncate=False)
    elif "output_dir" not in job_kwargs:
        StoredTable(spark, f"{options.output_dir}/{options.job}").replace(result)


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    run_job(start_session(), options)
