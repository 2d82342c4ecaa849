"""Command-line interface with one subcommand per job and one option per keyword-only parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from itertools import chain
from types import NoneType
from typing import get_args, get_origin, get_type_hints

from starloom.catalog import JOBS_BY_AREA
from starloom.model.operational import SOURCE_TABLES
from starloom.model.tables import SourceTable
from starloom.runtime.session import build_session

_DATA_DIR_HELP = (
    "folder with one <table>.parquet per source table; reports, models and most checks also take"
    " the folder of a warehouse"
)


def main(
    argv: Sequence[str] | None = None,
    jobs_by_area: Mapping[str, Sequence[Callable]] = JOBS_BY_AREA,
    program: str = "starloom",
) -> None:
    """Run the job specified on the command line, and write or show its result."""
    options = vars(_build_parser(jobs_by_area, program).parse_args(argv))
    name = options.pop("job")
    data_dir = options.pop("data_dir")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)

    result = options.pop("run")(build_session(f"starloom {name}"), data_dir, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _build_parser(
    jobs_by_area: Mapping[str, Sequence[Callable]], program: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program,
        description=f"Run a job. '{program} JOB --help' shows its options.",
        epilog="\n\n".join(
            _format_job_list(area, jobs) for area, jobs in jobs_by_area.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for job in chain.from_iterable(jobs_by_area.values()):
        job_parser = subparsers.add_parser(
            job.__name__, description=inspect.getdoc(job)
        )
        job_parser.set_defaults(run=job)
        job_parser.add_argument("data_dir", help=_DATA_DIR_HELP)
        job_parser.add_argument(
            "--output", help="new folder for the result; without it, a preview"
        )
        _add_job_options(job_parser, job)
    return parser


def _format_job_list(area: str, jobs: Sequence[Callable]) -> str:
    lines = [
        f"  {job.__name__:30}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
    ]
    return "\n".join([f"{area}:", *lines])


def _add_job_options(job_parser: argparse.ArgumentParser, job: Callable) -> None:
    hints = get_type_hints(job)
    defaults = job.__kwdefaults__ or {}
    for name in inspect.getfullargspec(job).kwonlyargs:
        param_type, default = hints[name], defaults.get(name)
        if NoneType in get_args(param_type):
            (param_type,) = (arg for arg in get_args(param_type) if arg is not NoneType)
        is_list = get_origin(param_type) is Sequence
        item_type = get_args(param_type)[0] if is_list else param_type
        job_parser.add_argument(
            f"--{name.replace('_', '-')}",
            type={date: date.fromisoformat, SourceTable: _source_table}.get(
                item_type, item_type
            ),
            nargs="+" if is_list else None,
            required=name not in defaults,
            default=argparse.SUPPRESS,
            help=(
                None
                if default is None
                else _describe_default(default if is_list else [default])
            ),
        )


def _describe_default(values: Sequence) -> str:
    formatted = ", ".join(str(getattr(value, "name", value)) for value in values)
    return f"default: {formatted}".replace("%", "%%")


def _source_table(name: str) -> SourceTable:
    tables = {table.name: table for table in SOURCE_TABLES}
    if name not in tables:
        raise argparse.ArgumentTypeError(f"{name} is none of {', '.join(tables)}")
    return tables[name]
