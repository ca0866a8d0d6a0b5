"""Run a job from the command line. A job's keyword-only parameters become its CLI options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from landfall.registry import Job, discover_jobs
from landfall.session import build_session
from landfall.settings import DEFAULTS, Settings, utc_now


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _read_lines(path: str) -> tuple[str, ...]:
    return tuple(
        line for line in Path(path).read_text(encoding="utf-8").splitlines() if line
    )


_PARSERS = {datetime: _parse_utc_timestamp, date: date.fromisoformat}


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("settings")
    group.add_argument(
        "--work-dir", help="shared folder for tables, checkpoints and reports"
    )
    group.add_argument(
        "--now", type=_parse_utc_timestamp, default=utc_now(), help="default: the clock"
    )
    group.add_argument("--cutover", type=date.fromisoformat, default=DEFAULTS.cutover)
    group.add_argument("--environment", default=DEFAULTS.environment)
    group.add_argument(
        "--catalog-schema", help="schema for registered tables and views"
    )
    group.add_argument(
        "--secrets-file",
        type=_read_lines,
        default=(),
        help="accepted secrets, one per line",
    )
    group.add_argument(
        "--continuous", action="store_true", help="keep a stream running"
    )
    group.add_argument(
        "--trigger-seconds", type=int, help="pace of a continuous stream"
    )
    group.add_argument(
        "--max-batch-bytes", type=int, help="input of a micro-batch, at most"
    )
    group.add_argument(
        "--state-partitions", type=int, help="state stores of a new stream"
    )


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        now=args.now,
        cutover=args.cutover,
        work_dir=args.work_dir,
        catalog_schema=args.catalog_schema,
        environment=args.environment,
        accepted_secrets=args.secrets_file,
        continuous=args.continuous,
        trigger_seconds=args.trigger_seconds,
        max_batch_bytes=args.max_batch_bytes,
        state_partitions=args.state_partitions,
    )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = "--" + option.name.replace("_", "-")
    option_type = next(iter(typing.get_args(option.annotation)), option.annotation)
    if typing.get_origin(option.annotation) is tuple:
        parser.add_argument(flag, type=option_type, nargs="+", default=option.default)
    elif option_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=option.default
        )
    elif option_type in (int, float, str, date, datetime):
        parse = _PARSERS.get(option_type, option_type)
        parser.add_argument(
            flag, type=parse, default=option.default, help="default: %(default)s"
        )


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("landfall", description="Run one of the jobs.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )
        subparser.add_argument(
            "--output", help="new folder to write the result to, as Parquet"
        )
        if "settings" in inspect.signature(job).parameters:
            _add_settings_arguments(subparser)
        for option in _get_job_options(job):
            _add_option(subparser, option)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    jobs = jobs or discover_jobs()
    args = build_parser(jobs).parse_args(argv)
    job = jobs[args.job]
    option_names = [
        option.name for option in _get_job_options(job) if hasattr(args, option.name)
    ]
    options = {name: getattr(args, name) for name in option_names}
    if "settings" in inspect.signature(job).parameters:
        options["settings"] = _build_settings(args)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    result = job(
        build_session(f"landfall {args.job}", args.master), args.data_dir, **options
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
