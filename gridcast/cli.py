"""Run any query or job from the command line."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from gridcast import plans, streaming
from gridcast.session import build_session
from gridcast.streaming.runner import Schedule

Jobs = dict[str, Callable[..., DataFrame]]


def get_available_jobs() -> Jobs:
    """Return all race jobs, keyed by name."""
    return discover_jobs(
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    )


def discover_jobs(modules: Iterable[ModuleType]) -> Jobs:
    """Return the public functions whose signatures start with ``spark, data_dir``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_argument_parser(parameter: inspect.Parameter) -> Callable[[str], object]:
    """Return the type converter: strings pass through; other values are parsed as JSON."""
    if parameter.annotation in (str, str | None):
        return str
    if parameter.annotation is Schedule:
        return lambda text: Schedule(**json.loads(text))
    return json.loads


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridcast", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_get_argument_parser(parameter),
                required=required,
                default=parameter.default,
                help=None if required else "default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the job selected on the command line, and show or save its result."""
    options = vars(_build_parser(jobs or get_available_jobs()).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridcast").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)
