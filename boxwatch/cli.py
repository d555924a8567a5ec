"""Command-line interface: `monitor` runs the scheduled pipeline, and `job` runs a single job."""

import argparse
import inspect
import json
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from functools import partial
from typing import get_args

from boxwatch import catalog
from boxwatch.operators import merging
from boxwatch.operators.policy import OwnerPolicy, Policy
from boxwatch.plans.periods import RUN_DATE
from boxwatch.plans.runs import MODES, Monitor
from boxwatch.session import build_session
from boxwatch.settings import DEFAULTS, Settings
from boxwatch.sources.tables import Tables

_MERGE_STRATEGIES = {
    "timestamp": merging.new_by_timestamp,
    "entry": merging.new_by_entry,
}
_OPTION_PARSERS = {date: date.fromisoformat, int: int, float: float, str: str}
_SETTINGS_HELP = 'thresholds to change, as JSON like {"lookback_days": 14}'


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="boxwatch", description="Raise cat health alerts from litter box logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_monitor_arguments(
        subparsers.add_parser(
            "monitor", help="update the history, detect, and spool the owners' e-mails"
        )
    )
    _add_job_subparsers(
        subparsers.add_parser("job", help="run a single job; 'job --help' lists them")
    )
    options = parser.parse_args(argv)
    options.command(options)


def _add_monitor_arguments(parser: argparse.ArgumentParser) -> None:
    today = _now().date()
    parser.add_argument("data_dir", help="folder with the input tables")
    parser.add_argument(
        "home", help="folder for the history, the alerts, the outbox and the mail spool"
    )
    parser.add_argument(
        "--date",
        type=date.fromisoformat,
        default=today,
        help="run date; today in UTC by default",
    )
    parser.add_argument(
        "--mode", choices=MODES, default="daily", help="which detections to run"
    )
    parser.add_argument(
        "--refresh",
        action="store_true",
        help="merge the fetches into the history first",
    )
    parser.add_argument(
        "--landing",
        help="folder of fetch responses as JSON lines, in place of the table of fetches",
    )
    parser.add_argument(
        "--only-new",
        action="store_true",
        help="leave out the alerts that earlier such runs posted",
    )
    parser.add_argument(
        "--merge-by",
        choices=_MERGE_STRATEGIES,
        default="timestamp",
        help="what makes a fetched entry new",
    )
    parser.add_argument(
        "--settings",
        type=partial(_override_settings, DEFAULTS),
        default=DEFAULTS,
        help=_SETTINGS_HELP,
    )
    parser.add_argument(
        "--owner-settings",
        action="store_true",
        help="let each account's own settings override them",
    )
    parser.set_defaults(command=_run_monitor)


def _run_monitor(options: argparse.Namespace) -> None:
    tables = Tables(build_session(), options.data_dir)
    settings = options.settings
    policy = (
        OwnerPolicy(tables.cats, tables.accounts, settings)
        if options.owner_settings
        else Policy(settings)
    )
    monitor = Monitor(
        tables,
        options.home,
        policy,
        merge=_MERGE_STRATEGIES[options.merge_by],
        landing=options.landing,
    )
    alerts_df, _, posted_df = monitor.run(
        options.date, options.refresh, options.mode, options.only_new
    )
    # Truncate to the hour so that a retry within the same hour counts as the same run.
    emails_df = monitor.dispatch(
        options.date, options.mode, _now().replace(minute=0, second=0, microsecond=0)
    )
    summary = f"{alerts_df.count()} alerts, {posted_df.count()} new messages, {emails_df.count()} new e-mails"
    print(f"{options.mode} run for {options.date}: {summary}")


def _add_job_subparsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in catalog.discover_jobs().items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument("data_dir", help="folder with the input tables")
        job_parser.add_argument(
            "--output",
            help="new folder for the result; without one, its first rows are shown",
        )
        for parameter in catalog.get_job_options(job):
            _add_option(job_parser, parameter)
        job_parser.set_defaults(command=partial(_run_job, job))


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Expose a job parameter as a CLI option if its type can be parsed from a string."""
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    option_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    if isinstance(default, date):
        # The run date defaults to today; other date defaults keep their offset from the run date.
        default = _now().date() + (
            timedelta() if parameter.name == "run_date" else default - RUN_DATE
        )
    if option_type is Settings:
        parser.add_argument(
            flag,
            type=partial(_override_settings, default),
            default=default,
            help=_SETTINGS_HELP,
        )
    elif isinstance(default, (*_OPTION_PARSERS, type(None))):
        parser.add_argument(
            flag,
            type=_OPTION_PARSERS[option_type],
            default=default,
            help=f"default: {default}",
        )


def _run_job(job: catalog.Job, options: argparse.Namespace) -> None:
    kwargs = {
        option.name: getattr(options, option.name, option.default)
        for option in catalog.get_job_options(job)
    }
    result_df = job(build_session(), options.data_dir, **kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _now() -> datetime:
    return datetime.now(UTC)


def _override_settings(settings: Settings, changes: str) -> Settings:
    try:
        return replace(settings, **json.loads(changes))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
