"""Run one of the built-in jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from reelfit.operators.curves import Grid
from reelfit.operators.loading import Members
from reelfit.operators.splits import Holdout
from reelfit.operators.study import StudySettings
from reelfit.plans import (
    compare,
    describe,
    evaluate,
    fit,
    ingest,
    live,
    maintain,
    predict,
    serve,
    split,
    suggest,
    tune,
)
from reelfit.session import build_session
from reelfit.sources.scratch import temporary_folders
from reelfit.sources.store import StoredTable

Jobs = dict[str, Callable[..., DataFrame]]

_JOB_MODULES = (
    ingest,
    maintain,
    describe,
    split,
    fit,
    predict,
    tune,
    evaluate,
    compare,
    serve,
    suggest,
    live,
)

# argparse options keyed by job parameter name. Each is added only to jobs that accept that parameter.
_OPTIONS = {
    "penalty": {
        "type": float,
        "help": "a tuned penalty, in place of the model's default",
    },
    "model_dir": {
        "help": "the folder of a stored model to use, in place of fitting one"
    },
    "moment": {
        "type": datetime.fromisoformat,
        "help": "the date and time to recommend for, in UTC",
    },
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "events received from this UTC time on judge the models",
    },
    "refresh": {
        "action": "store_true",
        "help": "fit the model again, and read anew what users have rated",
    },
    "effects": {
        "nargs": "+",
        "metavar": "MODEL",
        "help": "each model's effects in order, such as user,movie,year",
    },
    "members": {
        "nargs": 2,
        "metavar": ("RATINGS", "MOVIES"),
        "help": "the full names of the members in each zip file",
    },
}


def jobs() -> Jobs:
    """Return all public job functions, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, job_registry: Jobs | None = None) -> None:
    """Run the job named on the command line, optionally write its result, and print the first rows."""
    job_registry = job_registry or jobs()
    args = _build_parser(job_registry).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelfit").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))

    job = job_registry[args.job]
    parameters = inspect.signature(job).parameters
    job_writes_output = "output_dir" in parameters
    job_kwargs = {"output_dir": args.output} if job_writes_output else {}
    job_kwargs |= {
        name: value
        for name in _OPTIONS
        if (value := getattr(args, name, None)) is not None
    }
    if "members" in job_kwargs:
        job_kwargs["members"] = Members(*args.members)
    if "grid" in args:
        grids = (
            dict.fromkeys(compare.STANDARD.grids, args.grid)
            if args.grid
            else compare.STANDARD.grids
        )
        job_kwargs["settings"] = StudySettings(args.validation, args.test, grids)
        if args.grid and "grid" in parameters:
            job_kwargs["grid"] = args.grid
    with temporary_folders(spark):
        result_df = job(spark, args.input, **job_kwargs)
        if args.output and not job_writes_output:
            result_df = StoredTable(spark, f"{args.output}/{args.job}").publish(
                result_df
            )
        result_df.show(args.rows, truncate=60)


def _build_parser(job_registry: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelfit", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in job_registry.items():
        job_doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=job_doc.splitlines()[0].replace("%", "%%"), description=job_doc
        )
        command.add_argument(
            "input", help="the folder of input tables, or of delivered files"
        )
        command.add_argument(
            "--output", help="the folder for results; without it, nothing is kept"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to print"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        command.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting, as KEY=VALUE",
        )
        parameters = inspect.signature(job).parameters
        for param_name in filter(parameters.__contains__, _OPTIONS):
            command.add_argument(
                f"--{param_name.replace('_', '-')}", **_OPTIONS[param_name]
            )
        if "settings" in parameters:
            for holdout in ("validation", "test"):
                default = getattr(compare.STANDARD, holdout)
                help_text = f"how to draw the {holdout} rows"
                command.add_argument(
                    f"--{holdout}",
                    type=_holdout,
                    default=default,
                    metavar="SHARE:SEED",
                    help=help_text,
                )
            command.add_argument(
                "--grid",
                type=_grid,
                metavar="HIGHEST:STEPS",
                help="the penalties for every model",
            )
    return parser


def _holdout(text: str) -> Holdout:
    fraction, seed = text.split(":")
    return Holdout(float(fraction), int(seed))


def _grid(text: str) -> Grid:
    max_penalty, n_steps = text.split(":")
    return Grid(float(max_penalty), int(n_steps))


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
