"""Command-line interface with one subcommand per job, generated from the job's signature."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from claimloom.jobs import JOBS
from claimloom.session import create_cluster_session, create_local_session

DESCRIPTION = "Patient cohorts and studies from medical claims."


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    description: str = DESCRIPTION,
) -> None:
    args = vars(build_parser(jobs, description).parse_args(argv))
    job_name, cores, result_dir, num_rows = (
        args.pop(key) for key in ("job", "local", "result", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("claimloom").setLevel(logging.INFO)
    spark = (
        create_local_session(cores)
        if cores
        else create_cluster_session(f"claimloom {job_name}")
    )
    result_df = jobs[job_name](spark, **args)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(num_rows, truncate=40)


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, cli_description: str = DESCRIPTION
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimloom", description=cli_description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--result", metavar="DIR", help="save the result in this new folder"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="else print rows"
        )
        subparser.add_argument(
            "--local", metavar="CORES", type=int, help="run on this machine"
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add required job parameters as positional arguments and the rest as options typed by their defaults."""
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(parameter.name)
        elif default is False:
            parser.add_argument(option, action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(
                option, default=default, nargs="+", type=_get_argument_type(default[0])
            )
        else:
            parser.add_argument(
                option, default=default, type=_get_argument_type(default)
            )


def _get_argument_type(default: object) -> Callable[[str], object]:
    if isinstance(default, dt.date):
        return dt.date.fromisoformat
    return str if default is None else type(default)
