"""Command-line interface: ``run`` the batch job or a maintenance command, or write a ``query`` result to Parquet."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from ledgermill.analytics import queries as analytics
from ledgermill.models import queries as models
from ledgermill.plans import job, steps
from ledgermill.plans import queries as plans
from ledgermill.plans.changes import net_changes
from ledgermill.plans.compaction import MAX_DELETED_FRACTION, optimize_staging
from ledgermill.quality import queries as quality
from ledgermill.session import build_session
from ledgermill.sinks.parquet import replace_table
from ledgermill.sinks.staging import MAX_OVERLAP, StagingTable

_JOBS = {
    "run": job.run,
    "republish": job.republish,
    "replay": job.replay_rejects,
    "retract": job.retract,
}


def _discover_queries() -> dict[str, Callable]:
    return {
        name: function
        for module in (plans, steps, quality, analytics, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_job_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--archive-folder", help="folder of deliveries, searched at any depth"
    )
    parser.add_argument(
        "--archive-file", help="one delivery; used if no folder is given"
    )
    parser.add_argument(
        "--landing-table",
        help="Parquet table that holds the landing area, one row per file",
    )
    parser.add_argument(
        "--mapping-path", required=True, help="code mapping, as CSV or Parquet"
    )
    parser.add_argument(
        "--staging-path", required=True, help="staging folder, which is added to"
    )
    parser.add_argument(
        "--output-path", required=True, help="published table, which is replaced"
    )
    parser.add_argument(
        "--rejects-path", required=True, help="folder for what is set aside"
    )
    parser.add_argument(
        "--extra-identity",
        nargs="+",
        default=(),
        metavar="FIELD",
        help="more identity fields to keep",
    )
    parser.add_argument(
        "--all-identity",
        action="store_true",
        help="keep every identity field that a filing has",
    )
    parser.add_argument(
        "--merge",
        action="store_true",
        help="merge the extract into the published table",
    )
    parser.add_argument(
        "--extract-file",
        help="the CSV extract: a file with a header row, or a folder of them",
    )
    parser.add_argument(
        "--versioned-output",
        action="store_true",
        help="publish to a new folder inside the output path",
    )
    parser.add_argument(
        "--kept-releases",
        type=int,
        metavar="N",
        help="report all earlier releases but N as expired",
    )
    parser.add_argument(
        "--totals-path",
        help="store control totals here, and publish only if they add up",
    )
    parser.add_argument(
        "--company-buckets",
        type=int,
        metavar="N",
        help="publish from a copy of staging in N buckets",
    )
    parser.add_argument(
        "--rows-per-range",
        type=int,
        metavar="N",
        help="rewrite only the touched ranges of N output rows",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgermill",
        description=__doc__,
        epilog="@FILE stands for the arguments in that file, one per line, which makes it a run profile.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    parent_parsers = [_build_job_options_parser()]
    subparsers.add_parser(
        "run",
        parents=parent_parsers,
        help="ingest deliveries and publish the company-year table",
    )
    subparsers.add_parser(
        "republish", parents=parent_parsers, help="publish staging as it is"
    )
    subparsers.add_parser(
        "replay",
        parents=parent_parsers,
        help="repair quarantined filings and add them to staging",
    )
    retract_parser = subparsers.add_parser(
        "retract",
        parents=parent_parsers,
        help="withdraw some days' deliveries and publish again",
    )
    retract_parser.add_argument(
        "--first-day", type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
    )
    retract_parser.add_argument(
        "--last-day", type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
    )
    retract_parser.add_argument(
        "--skip-undated",
        action="store_true",
        help="keep rows that have no time of delivery",
    )

    restore_parser = subparsers.add_parser(
        "restore", help="make an earlier version of staging the latest again"
    )
    restore_parser.add_argument("--staging-path", required=True, help="staging folder")
    restore_parser.add_argument(
        "--version", type=int, required=True, help="number of the version to go back to"
    )

    tidy_parser = subparsers.add_parser(
        "tidy", help="rewrite scattered and thinned files of staging; no row changes"
    )
    tidy_parser.add_argument("--staging-path", required=True, help="staging folder")
    tidy_parser.add_argument(
        "--most-overlap",
        type=int,
        default=MAX_OVERLAP,
        help="files of a month per company lookup",
    )
    tidy_parser.add_argument(
        "--most-deleted",
        type=float,
        default=MAX_DELETED_FRACTION,
        help="share of deleted rows in a file",
    )

    changes_parser = subparsers.add_parser(
        "changes",
        help="list the filings that staging has gained or lost since a version",
    )
    changes_parser.add_argument("--staging-path", required=True, help="staging folder")
    changes_parser.add_argument(
        "--since", type=int, required=True, help="number of the version to compare with"
    )
    changes_parser.add_argument(
        "--output-path", required=True, help="result table, which is replaced"
    )

    query_parser = subparsers.add_parser(
        "query", help="write a report, an analysis or a step of the job to Parquet"
    )
    query_parser.add_argument(
        "name",
        choices=sorted(_discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--data-dir", required=True, help="folder with the input tables"
    )
    query_parser.add_argument(
        "--output-path", required=True, help="result table, which is replaced"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig()
    logging.getLogger("ledgermill").setLevel(logging.INFO)
    command = options.pop("command")
    if command == "query":
        replace_table(
            _discover_queries()[options["name"]](build_session(), options["data_dir"]),
            options["output_path"],
        )
    elif command == "restore":
        StagingTable(build_session(), options["staging_path"]).restore(
            options["version"]
        )
    elif command == "tidy":
        optimize_staging(
            StagingTable(build_session(), options.pop("staging_path")), **options
        )
    elif command == "changes":
        staging = StagingTable(build_session(), options["staging_path"])
        changes = staging.snapshot().changes_since(staging.snapshot(options["since"]))
        replace_table(net_changes(changes), options["output_path"])
    else:
        setting_names = {
            setting.name for setting in fields(job.JobSettings)
        } & options.keys()
        try:
            settings = job.JobSettings(
                **{name: options.pop(name) for name in setting_names}
            )
        except ValueError as error:
            parser.error(str(error))
        _JOBS[command](build_session(), settings, **options)


if __name__ == "__main__":
    main()
