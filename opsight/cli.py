"""Command-line interface with one subcommand per job, exposing job parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import UTC, date, datetime
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from opsight import plans, streaming
from opsight.functions.times import as_utc
from opsight.session import build_session

Job = Callable[..., DataFrame]


def _discover_jobs(package: ModuleType) -> Iterator[Job]:
    """Yield the package's jobs: public functions whose first parameter is `spark`."""
    for module_info in iter_modules(package.__path__, f"{package.__name__}."):
        for name, func in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            is_public = func.__module__ == module_info.name and not name.startswith("_")
            if is_public and list(inspect.signature(func).parameters)[:1] == ["spark"]:
                yield func


JOBS = {
    job.__name__: job
    for package in (plans, streaming)
    for job in _discover_jobs(package)
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run the selected job, show its first rows, and return the exit status."""
    args = build_parser(datetime.now(UTC), jobs).parse_args(argv)
    job = jobs[args.job]
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _job_parameters(job)
    }
    result_df = job(build_session(args.master), **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    if args.show:
        result_df.show(args.show, truncate=60)
    return 1 if args.fail_if and not result_df.filter(args.fail_if).isEmpty() else 0


def build_parser(
    now: datetime, jobs: Mapping[str, Job] = JOBS
) -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(prog="opsight", description="Run a job on Spark.")
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit does not set one"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="number of result rows to print"
    )
    parser.add_argument(
        "--save", help="new folder to write the whole result to, as Parquet"
    )
    parser.add_argument(
        "--fail-if", help="exit with status 1 if a row meets this SQL condition"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        hints = get_type_hints(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for param in _job_parameters(job):
            _add_parameter(subparser, _with_time_default(param, now), hints[param.name])
    return parser


def _job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _with_time_default(param: inspect.Parameter, now: datetime) -> inspect.Parameter:
    """Default `now` and `today` to the current time; make other date/time parameters required."""
    if not isinstance(param.default, date):
        return param
    time_defaults = {"now": now.replace(microsecond=0), "today": now.date()}
    return param.replace(default=time_defaults.get(param.name, param.empty))


def _add_parameter(
    parser: argparse.ArgumentParser, param: inspect.Parameter, hint: Any
) -> None:
    settings = _argparse_settings(hint)
    option = "--" + param.name.replace("_", "-")
    if param.kind is not param.KEYWORD_ONLY:
        parser.add_argument(param.name, **settings)
    elif param.default is param.empty:
        parser.add_argument(option, required=True, **settings)
    else:
        settings |= {"default": param.default, "help": "default: %(default)s"}
        parser.add_argument(option, **settings)


def _argparse_settings(hint: Any) -> dict[str, Any]:
    """Return argparse settings for a type hint. Mappings, tables and rules are passed as JSON."""
    origin = get_origin(hint)
    type_args = get_args(hint)
    if origin is UnionType:
        return _argparse_settings(
            next(t for t in type_args if t not in (NoneType, DataFrame))
        )
    if origin is tuple:
        if get_origin(type_args[0]) is tuple:
            return {"nargs": 2, "action": "append"}
        return {"nargs": "*"} | _argparse_settings(type_args[0])
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if is_dataclass(hint):
        return {"type": lambda text: hint(**json.loads(text)), "metavar": "JSON"}
    if hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": {datetime: as_utc, date: date.fromisoformat}.get(hint, hint)}
