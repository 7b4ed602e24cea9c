"""Command-line interface: one subcommand per job, with options derived from its signature."""

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Mapping, Sequence
from types import UnionType

from equirank.plans import (
    backtests,
    datasets,
    features,
    ingest,
    model_studies,
    peers,
    production,
    reports,
    requests,
    trading,
    training,
    workflow,
)
from equirank.session import build_session
from equirank.streaming import prices as price_streams
from equirank.streaming import scores as score_streams
from equirank.streaming import trading as trading_streams

_JOB_MODULES = [
    ingest,
    features,
    datasets,
    training,
    model_studies,
    backtests,
    reports,
    peers,
    production,
    workflow,
    requests,
    trading,
    price_streams,
    score_streams,
    trading_streams,
]

JOBS = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the selected job, then preview its result or write it as Parquet."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_dir = options.pop("result_dir")
    result = job(build_session(options.pop("cores")), **options)
    if result_dir is None:
        result.show(truncate=40)
    else:
        result.write.parquet(result_dir)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="equirank", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument(
            "--result-dir", help="new folder for the result, instead of a preview"
        )
        command.add_argument("--cores", type=int, help="run locally on this many cores")
        _add_job_options(command, job)
    return parser


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.default is not inspect.Parameter.empty:
            command.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                help=None if parameter.default is None else "default: %(default)s",
                **_get_argparse_options(parameter.annotation),
            )


def _get_argparse_options(annotation) -> dict:
    """Map a type annotation to argparse options for a number, list, JSON object or string."""
    arg_type = (
        typing.get_args(annotation)[0]
        if isinstance(annotation, UnionType)
        else annotation
    )
    if typing.get_origin(arg_type) is Sequence:
        return {"type": typing.get_args(arg_type)[0], "nargs": "+"}
    if typing.get_origin(arg_type) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    return {"type": arg_type if arg_type in (int, float) else str}
