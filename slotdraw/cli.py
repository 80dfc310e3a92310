"""Command-line interface. Run ``python -m slotdraw <job> ...`` or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from slotdraw.plans import (
    controls,
    csv_intake,
    daily_runs,
    data_quality,
    day_end,
    estimates,
    feed_quality,
    funding,
    ledger,
    models,
    reports,
    slot_maintenance,
    what_if,
)
from slotdraw.session import session_builder
from slotdraw.sources.outputs import OutputFolder
from slotdraw.streaming import landing, restating, settling, slot_changes

_JOB_MODULES = (
    reports,
    csv_intake,
    ledger,
    controls,
    funding,
    data_quality,
    feed_quality,
    slot_maintenance,
    daily_runs,
    day_end,
    what_if,
    estimates,
    models,
    landing,
    settling,
    restating,
    slot_changes,
)
# Jobs that print their own result preview.
_SELF_PRINTING_JOBS = (reports.settle_csv_files, reports.csv_withdrawal_report)


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


# Command-line argument definitions for job parameters.
_ARGUMENTS = {
    "data_dir": {"help": "folder of the input tables"},
    "balance_location": {"help": "CSV file of slots, or a folder of them"},
    "withdrawal_location": {"help": "CSV file of withdrawals, or a folder of them"},
    "model_dir": {"help": "output folder of failure_risk_model"},
    "--strict": {
        "action": "store_true",
        "help": "stop on an invalid row instead of quarantining it",
    },
    "--ordered": {
        "action": "store_true",
        "help": "number and write the report in its reading order",
    },
    "--arithmetic": {"choices": ["cents", "double"]},
    "--through": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "last UTC day to settle",
    },
    "--day": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "UTC day at whose end to show the slots",
    },
    "--training-rows": {
        "type": int,
        "help": "about how many rows to learn from at most",
    },
    "--more-to-come": {
        "action": "store_true",
        "help": "leave rows that later input could precede to the next run",
    },
    "--slack": {
        "type": _minutes,
        "metavar": "MINUTES",
        "help": "how far out of order later input may be",
    },
    "--max-lag": {
        "type": _minutes,
        "metavar": "MINUTES",
        "help": "how long to wait for an idle feed",
    },
    "--patience": {
        "type": _minutes,
        "metavar": "MINUTES",
        "help": "how late a request may be and still be settled",
    },
    "--period": {"choices": restating.PERIODS, "help": "length of a booking period"},
}


def discover_jobs() -> dict[str, Callable]:
    """Return all jobs by name. A job is a public function in a job module that has a ``spark`` parameter."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="slotdraw", description="Settle withdrawals against balance slots."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    # Omitted options are not passed to the job, so its own defaults apply.
    parser_kwargs = {"argument_default": argparse.SUPPRESS}
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            **parser_kwargs,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output-dir",
            help="folder for the results; without it they are only shown",
        )
        for flag, options in _ARGUMENTS.items():
            if flag.lstrip("-").replace("-", "_") in inspect.signature(job).parameters:
                subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    spark = session_builder(f"slotdraw {job.__name__}").getOrCreate()
    output_dir = (
        None
        if "output_dir" in inspect.signature(job).parameters
        else arguments.pop("output_dir", None)
    )
    result = job(spark, **arguments)
    if output_dir:
        result = OutputFolder(spark, output_dir).publish(job.__name__, result)
    if job not in _SELF_PRINTING_JOBS:
        result.show(reports.PREVIEW_ROWS, truncate=False)


if __name__ == "__main__":
    main()
