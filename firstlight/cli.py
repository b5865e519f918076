"""``python -m firstlight <job> <data folder> [options]``: options map to job keyword arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame

from firstlight.plans import (
    consumers,
    daily_active,
    documents,
    ingest,
    live_metrics,
    predictions,
    reports,
    seen_sets,
    usage,
)
from firstlight.session import build_session
from firstlight.streaming.job import Pace

Jobs = dict[str, Callable[..., DataFrame]]

_AREAS = (
    ingest,
    daily_active,
    seen_sets,
    consumers,
    documents,
    live_metrics,
    reports,
    usage,
    predictions,
)


def jobs() -> Jobs:
    """Return all built-in jobs, keyed by name."""
    return {
        name: job
        for module in _AREAS
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _keyword_parameters(func: Callable) -> list[inspect.Parameter]:
    params = inspect.signature(func).parameters.values()
    return [param for param in params if param.default is not param.empty]


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for param in _keyword_parameters(func):
        flag = f"--{param.name.replace('_', '-')}"
        param_type, *other_types = get_args(param.annotation) or [param.annotation]
        if param_type is Pace:
            _add_options(parser, Pace)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            help_text = None if param.default is None else "default: %(default)s"
            parser.add_argument(
                flag, type=param_type, default=param.default, help=help_text
            )
            if other_types and param.default is not None:
                unset_flag = f"--any{flag[1:]}"
                help_text = f"do without {flag}"
                parser.add_argument(
                    unset_flag, dest=param.name, action="store_const", help=help_text
                )


def _parsed_options(args: argparse.Namespace, func: Callable) -> dict:
    return {
        param.name: (
            Pace(**_parsed_options(args, Pace))
            if param.annotation is Pace
            else getattr(args, param.name)
        )
        for param in _keyword_parameters(func)
    }


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="firstlight")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in (offered or jobs()).items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--result-dir", help="a new folder to write the whole result to"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (%(default)s)"
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Run the selected job from the ``offered`` registry, which defaults to ``jobs()``."""
    args = build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("firstlight").setLevel(logging.INFO)
    job = (offered or jobs())[args.job]
    spark = build_session(f"firstlight {args.job}")
    result_df = job(spark, args.data_dir, **_parsed_options(args, job))
    if args.result_dir:
        result_df.write.parquet(args.result_dir)
        result_df = spark.read.schema(result_df.schema).parquet(args.result_dir)
    if args.show:
        result_df.show(args.show)
