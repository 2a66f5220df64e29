"""Command-line interface: ``python -m starloom JOB [options]``. Options are derived from each job's signature."""

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from starloom.adhoc import matches, rows, summaries, times, work_tables
from starloom.models import categories, delivery_times, demand, lead_wins, segments
from starloom.plans import (
    build,
    customer_history,
    deliveries,
    dimensions,
    facts,
    handover,
    history_repair,
    listings,
    order_files,
    product_history,
    redelivery,
    refresh,
    staging,
    upkeep,
)
from starloom.quality import audits, checks, profiles, spellings
from starloom.reports import (
    customers,
    dashboard,
    estimates,
    marketing,
    operations,
    products,
    revenue,
    star,
    versions,
)
from starloom.session import start_session
from starloom.streaming import inboxes

Job = Callable[..., DataFrame]

_MODULES = (
    *(
        build,
        refresh,
        inboxes,
        upkeep,
        handover,
        order_files,
        staging,
        dimensions,
        facts,
        deliveries,
        listings,
    ),
    *(
        product_history,
        customer_history,
        history_repair,
        redelivery,
        profiles,
        checks,
        audits,
        spellings,
    ),
    *(
        star,
        dashboard,
        revenue,
        products,
        versions,
        customers,
        operations,
        marketing,
        estimates,
    ),
    *(segments, lead_wins, delivery_times, categories, demand),
    *(rows, summaries, matches, times, work_tables),
)
_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    tuple[str, ...]: lambda names: tuple(names.split(",")),
}


def jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions that take a session and a directory and return a DataFrame."""
    jobs_by_name = {}
    for module in _MODULES:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                parameters = list(inspect.signature(function).parameters)
                if parameters[:2] in (
                    ["spark", "source_dir"],
                    ["spark", "warehouse_dir"],
                ):
                    jobs_by_name[name] = function
    return jobs_by_name


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add an option for a parameter that can be parsed from a single argument. Other parameters keep their defaults."""
    required = parameter.default is parameter.empty
    kwargs = (
        {"required": True}
        if required
        else {"default": parameter.default, "help": "default: %(default)s"}
    )
    flag = f"--{parameter.name.replace('_', '-')}"
    type_args = typing.get_args(parameter.annotation)
    if typing.get_origin(parameter.annotation) is typing.Literal:
        parser.add_argument(flag, choices=type_args, **kwargs)
    elif converter := _PARSERS.get(
        type_args[0] if type(None) in type_args else parameter.annotation
    ):
        parser.add_argument(flag, type=converter, **kwargs)


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``offered``, which defaults to the warehouse jobs."""
    parser = argparse.ArgumentParser(prog="starloom", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (offered or jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    result = job(start_session(f"starloom {job.__name__}"), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(40, truncate=40)
