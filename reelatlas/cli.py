"""Command-line interface: ``list`` the jobs, ``run`` a job, or ``lookup`` titles in a saved film map."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelatlas.errors import ReelAtlasError
from reelatlas.jobs import JOBS
from reelatlas.plans.end_to_end import answer_titles
from reelatlas.session import build_session
from reelatlas.settings import LAYOUT_INIT_METHODS, RECENT_ORDERS, Settings
from reelatlas.sources.tables import create_small_dataframe
from reelatlas.sources.workspace import Workspace
from reelatlas.streaming import Pace


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(Settings)
    }
    try:
        settings = Settings(
            **{name: value for name, value in overrides.items() if value is not None}
        )
    except ValueError as error:
        parser.error(str(error))

    spark = build_session(args.local_cores)
    try:
        if args.command == "run":
            _run(spark, args, settings).show(args.show, truncate=40)
        else:
            _print_recommendations(spark, args.titles, args.out)
    except (ReelAtlasError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Run a job. If ``--out`` is set and the job writes no tables itself, publish its result under the job name."""
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        "settings": settings,
        "out_dir": args.out,
        "pace": Pace(args.files_per_batch, args.interval),
    }
    result_df = job(
        spark,
        args.data,
        **{name: value for name, value in job_kwargs.items() if name in job_params},
    )
    if args.out and "out_dir" not in job_params:
        return Workspace(spark, args.out).publish(args.job, result_df)
    return result_df


def _print_recommendations(
    spark: SparkSession, titles: Sequence[str], out_dir: str
) -> None:
    requests_df = create_small_dataframe(
        spark, enumerate(titles), "place int, title string"
    )
    for row in sorted(
        answer_titles(requests_df, out_dir)
        .select("place", "title", "message")
        .collect()
    ):
        print(row.message or f"{row.title}: there is no recent film to recommend")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelatlas", description="Film maps and recommendations on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run = subparsers.add_parser("run", help="run a job")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--out", help="folder for the output tables; give it again to resume"
    )
    run.add_argument("--show", type=int, default=10, help="rows of the result to print")
    run.add_argument(
        "--files-per-batch",
        type=int,
        default=Pace().files_per_batch,
        help="for streams",
    )
    run.add_argument(
        "--interval",
        help="keep a stream running, with this time between batches, such as '1 minute'",
    )
    settings = run.add_argument_group("settings", "see reelatlas.Settings")
    settings.add_argument("--run-date", type=date.fromisoformat, help="default: today")
    settings.add_argument(
        "--strict", action="store_true", help="fail on the first bad response"
    )
    settings.add_argument(
        "--stop-languages",
        type=lambda text: tuple(text.split(",")),
        help="such as en,fr",
    )
    settings.add_argument(
        "--recent-order", choices=RECENT_ORDERS, help="what ranks the second feed"
    )
    settings.add_argument(
        "--recent-any-year",
        action="store_true",
        help="let the second feed take films of any year",
    )
    settings.add_argument("--min-dist", type=float)
    settings.add_argument("--layout-start", choices=LAYOUT_INIT_METHODS)
    for field in fields(Settings):
        if field.type.startswith("int"):
            settings.add_argument(
                f"--{field.name.replace('_', '-')}",
                type=int,
                help=f"default: {field.default}",
            )

    lookup = subparsers.add_parser(
        "lookup", help="answer titles from a written map, without refitting"
    )
    lookup.add_argument("titles", nargs="+")
    lookup.add_argument(
        "--out",
        required=True,
        help="output folder of recommend_from_pages or recommend_from_films",
    )

    for subparser in (run, lookup):
        subparser.add_argument(
            "--local-cores",
            type=int,
            help="run on this machine instead of as submitted",
        )
    return parser
