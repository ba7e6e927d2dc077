"""Command-line interface: ``backlot JOB FOLDER [options]``, with one option per job parameter."""

import argparse
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import datetime
from pathlib import Path

from backlot.jobs import Job, discover_jobs
from backlot.plans.operations.transfer import import_table
from backlot.session import build_session
from backlot.sources.catalogue import Catalogue
from backlot.sources.snapshots import publish
from backlot.streaming import Feed

_PARSERS: dict[object, Callable[[str], object]] = {
    str: str,
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
}


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    """Add a CLI option for a parameter, if its type can be parsed from the command line."""
    value_type = (
        typing.get_args(annotation)[0]
        if isinstance(annotation, types.UnionType)
        else annotation
    )
    flag = "--" + name.replace("_", "-")
    is_required = default is inspect.Parameter.empty
    kwargs = (
        {"required": True}
        if is_required
        else {"default": default, "help": "default: %(default)s"}
    )
    if value_type is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    elif value_type == Sequence[str]:
        parser.add_argument(flag, nargs="+", **kwargs)
    elif typing.get_origin(value_type) is Mapping:
        parser.add_argument(
            flag,
            type=lambda path: json.loads(Path(path).read_text()),
            metavar="JSON_FILE",
            **kwargs
        )
    elif value_type in _PARSERS:
        parser.add_argument(flag, type=_PARSERS[value_type], **kwargs)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def build_parser(
    jobs: Mapping[str, Job] | None = None, program: str = "backlot"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job. Defaults to the film catalogue jobs."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job over a folder of tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(
        (jobs or {**discover_jobs(), "import_table": import_table}).items()
    ):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument(
            "source",
            help=(
                "the JDBC URL" if job is import_table else "the folder with the tables"
            ),
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="publish the result there instead of showing its start",
        )
        for parameter in _get_job_parameters(job):
            if parameter.annotation is Feed:
                for field in fields(Feed):
                    _add_option(command, field.name, field.type, field.default)
            else:
                _add_option(
                    command, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run the job named on the command line."""
    args = vars((parser or build_parser()).parse_args(argv))
    job = args["job"]
    if "landing_dir" in args:
        args["feed"] = Feed(**{field.name: args[field.name] for field in fields(Feed)})
    logging.basicConfig(format="%(message)s")
    logging.getLogger("backlot").setLevel(logging.INFO)

    spark = build_session()
    options = {
        parameter.name: args[parameter.name]
        for parameter in _get_job_parameters(job)
        if parameter.name in args
    }
    reads_catalogue = (
        list(inspect.signature(job).parameters.values())[1].annotation is not str
    )
    source = (
        Catalogue(spark, args["source"], strict=True)
        if reads_catalogue
        else args["source"]
    )
    result_df = job(spark, source, **options)
    if args["save"]:
        publish(spark, {job.__name__: result_df}, args["save"])
    else:
        result_df.show(truncate=60)
