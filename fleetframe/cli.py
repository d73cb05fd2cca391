"""Run one job over the recorded container-engine traffic of a fleet."""

from __future__ import annotations

import argparse
import inspect
import json
import re
from collections.abc import Iterator, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

from fleetframe import catalog
from fleetframe.plans.rollouts import Rule
from fleetframe.session import build_session
from fleetframe.sources import scratch
from fleetframe.streaming.source import CaptureStream

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, then save its result or print the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    save_path = options.pop("save")
    spark = build_session(master)
    with scratch.removed_afterwards(spark):
        result_df = job(spark, **options)
        if save_path:
            result_df.write.parquet(save_path)
        else:
            result_df.show()


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per parameter of a supported type."""
    parser = argparse.ArgumentParser(prog="fleetframe", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (catalog.loaders() | catalog.jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        for parameter in _iter_job_parameters(job):
            _add_option(command, parameter)
        command.add_argument(
            "--save", metavar="DIR", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit names one"
        )
    return parser


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``15m``, ``6h`` or ``7d``."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def rules_file(path: str) -> list[Rule]:
    """Load rules from a JSON array of ``{"where": SQL condition, "set": {field: new value}}``."""
    try:
        return [
            (rule["where"], rule["set"]) for rule in json.loads(Path(path).read_bytes())
        ]
    except (OSError, KeyError) as error:
        raise argparse.ArgumentTypeError(
            f"cannot read rules from {path}: {error!r}"
        ) from error


# Keyword arguments for ``add_argument``, keyed by the parameter's type annotation.
_ARGPARSE_KWARGS_BY_TYPE: dict[str, dict[str, Any]] = {
    "str": {},
    "Sequence[str]": {"nargs": "+"},
    "inputs.Containers": {"nargs": "+", "metavar": "HOST/CONTAINER"},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": datetime.fromisoformat},
    "timedelta": {"type": duration},
    "Rules": {"type": rules_file, "metavar": "FILE"},
}


def _iter_job_parameters(job: catalog.Job) -> Iterator[inspect.Parameter]:
    """Yield a job's parameters, expanding a streaming job's ``**kwargs`` into the ``CaptureStream`` options."""
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is parameter.VAR_KEYWORD:
            stream_params = inspect.signature(CaptureStream).parameters.values()
            yield from (
                param for param in stream_params if param.default is not param.empty
            )
        else:
            yield parameter


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    type_name = parameter.annotation.removesuffix(" | None")
    if type_name not in _ARGPARSE_KWARGS_BY_TYPE:
        return
    flag = parameter.name.replace("_", "-")
    default = parameter.default
    # Require output_dir: without it, a job writes to scratch storage, which is deleted after the run.
    if default is parameter.empty or parameter.name == "output_dir":
        command.add_argument(
            f"--{flag}", required=True, **_ARGPARSE_KWARGS_BY_TYPE[type_name]
        )
        return
    command.add_argument(
        f"--{flag}",
        default=default,
        help="default: %(default)s",
        **_ARGPARSE_KWARGS_BY_TYPE[type_name],
    )
