"""Run a query or job over a bank's tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from twinledger.catalog import discover_jobs
from twinledger.plans.profile.queries import open_profiles, search_names
from twinledger.session import build_session
from twinledger.settings import DEFAULT_SETTINGS, Settings
from twinledger.sources.declaration import SchemaError
from twinledger.sources.published import publish_dataset
from twinledger.sources.retention import expire
from twinledger.sources.scratch import delivery

# The arguments of the jobs that have a parameter of that name.
_OPTIONS = {
    "output": (
        "--output",
        {
            "required": True,
            "metavar": "FOLDER",
            "help": "where the job keeps its tables",
        },
    ),
    "published": (
        "--published",
        {"metavar": "FOLDER", "help": "output of publish_segments; default: --output"},
    ),
    "indexed": (
        "--indexed",
        {
            "metavar": "FOLDER",
            "help": "output of customer_name_index; default: scan all names",
        },
    ),
    "catalog_table": (
        "--catalog-table",
        {"metavar": "NAME", "help": "a table to point at the current editions"},
    ),
    "from_date": (
        "--from-date",
        {"type": date.fromisoformat, "help": "default: the close of the month before"},
    ),
    "ids": ("ids", {"nargs": "+", "type": int, "help": "customer ids"}),
    "terms": ("terms", {"nargs": "*", "help": "customer ids or fragments of names"}),
}


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, described by its docstring, and a few that work on stored results alone."""
    parser = argparse.ArgumentParser(prog="twinledger", description=__doc__)
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add(
        function: Callable, first: str, about_first: str
    ) -> argparse.ArgumentParser:
        about = inspect.getdoc(function)
        summary = about.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(
            function.__name__, help=summary, description=about
        )
        command.add_argument(first, help=about_first)
        for name in list(inspect.signature(function).parameters)[2:]:
            if name in _OPTIONS:
                command.add_argument(_OPTIONS[name][0], **_OPTIONS[name][1])
        return command

    for name, job in discover_jobs().items():
        command = add(
            job, "location", "folder or catalog namespace of the input tables"
        )
        command.add_argument(
            "--as-of",
            type=date.fromisoformat,
            help="default: the date that both books reach",
        )
        command.add_argument(
            "--settings", metavar="TOML", help="thresholds, policies and table layout"
        )
        command.add_argument(
            "--save", metavar="FOLDER", help=f"store the whole result in FOLDER/{name}"
        )
    add(open_profiles, "folder", "output of profile_report")
    add(search_names, "folder", "output of customer_name_index")
    expiry = add(expire, "folder", "output of a job that publishes editions")
    expiry.add_argument(
        "--keep",
        type=int,
        default=2,
        help="editions to keep, the current one included; default: 2",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("twinledger").setLevel(logging.INFO)
    with delivery():
        if args.job == "open_profiles":
            open_profiles(build_session(), args.folder, args.ids).show(
                truncate=48, vertical=True
            )
        elif args.job == "search_names":
            search_names(build_session(), args.folder, args.terms).show(truncate=48)
        elif args.job == "expire":
            for entry in expire(build_session(), args.folder, args.keep):
                print(
                    "deleted" if entry.deleted else "to clear",
                    entry.edition or "-",
                    entry.folder,
                    sep="\t",
                )
        else:
            _run_job(args)


def _run_job(args: argparse.Namespace) -> None:
    settings = Settings.from_toml(args.settings) if args.settings else DEFAULT_SETTINGS
    settings = replace(settings, as_of=args.as_of or settings.as_of)
    options = {name: getattr(args, name) for name in _OPTIONS if name in args}
    try:
        result = discover_jobs()[args.job](
            build_session(), args.location, settings, **options
        )
    except SchemaError as error:
        raise SystemExit(f"twinledger: {error}") from error
    if args.save:
        publish_dataset(result, args.save, args.job)
    else:
        result.show(truncate=48)
