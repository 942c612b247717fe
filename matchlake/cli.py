"""Build and update a store of match tables from fetched pages, and run queries on it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import fields
from datetime import date
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from matchlake.plans.bootstrap import bootstrap
from matchlake.plans.consolidation import consolidate_store
from matchlake.plans.inventory import monthly_inventory
from matchlake.plans.refresh import catch_up, refresh_all, run_log
from matchlake.plans.storage import dead_folders, storage_summary
from matchlake.queries.catalog import QUERIES
from matchlake.session import build_session
from matchlake.sources.scratch import temporary_steps
from matchlake.sources.store import Store
from matchlake.sources.tables import blocked_ids, read_pages, stream_table
from matchlake.streaming.ingest import apply_waiting_pages, start_refresh

# argparse settings for each supported job parameter type. Parameters of other types can only be set from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
    Collection[str]: {"nargs": "+"},
}
_ARGPARSE_KWARGS_BY_TYPE |= {
    param_type | None: kwargs for param_type, kwargs in _ARGPARSE_KWARGS_BY_TYPE.items()
}


def _bootstrap(
    spark: SparkSession, listing_pages: str, match_pages: str, store_folder: str
) -> DataFrame:
    """Build a store's three tables from folders of listing pages and match pages."""
    store = Store(spark, store_folder)
    pages = read_pages(spark, listing_pages, "listing_pages"), read_pages(
        spark, match_pages, "match_pages"
    )
    bootstrap(store, *pages, blocked_ids(store))
    return monthly_inventory(store)


def _follow(
    spark: SparkSession,
    listing_pages: str,
    match_pages: str,
    store_folder: str,
    every: str | None = None,
    finish: bool = False,
) -> DataFrame:
    """Stream new pages into a store, once or at an interval; --finish applies pages still waiting for listings."""
    store = Store(spark, store_folder)
    page_streams = stream_table(spark, listing_pages, "listing_pages"), stream_table(
        spark, match_pages, "match_pages"
    )
    start_refresh(*page_streams, store, every).awaitTermination()
    if finish:
        apply_waiting_pages(store)
    return run_log(store)


JOBS: dict[str, Callable[..., DataFrame]] = {
    "bootstrap": _bootstrap,
    "refresh": refresh_all,
    "catch_up": catch_up,
    "follow": _follow,
    "consolidate": consolidate_store,
    "storage": storage_summary,
    "dead_folders": dead_folders,
    **QUERIES,
}


def _search_parameters(job: Callable[..., DataFrame]) -> dict[str, type]:
    """Map each job parameter that accepts named searches to its search class."""
    annotations = {
        name: parameter.annotation
        for name, parameter in inspect.signature(job).parameters.items()
    }
    return {
        name: get_args(param_type)[1]
        for name, param_type in annotations.items()
        if get_origin(param_type) is Mapping
    }


def _build_search_options(
    job: Callable[..., DataFrame], options: dict[str, Any]
) -> None:
    """Replace the search criteria in ``options`` with one named search. If none are set, the job's default applies."""
    for name, search_cls in _search_parameters(job).items():
        criteria = {
            field.name: options.pop(field.name)
            for field in fields(search_cls)
            if field.name in options
        }
        if criteria:
            options[name] = {"search": search_cls(**criteria)}


def _add_job_subparsers(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable[..., DataFrame]]
) -> None:
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        for parameter in inspect.signature(job).parameters.values():
            kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation)
            if kwargs is None:
                continue
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **kwargs)
            else:
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    help="default: %(default)s",
                    **kwargs,
                )
        for search_cls in _search_parameters(job).values():
            criteria_group = subparser.add_argument_group(
                "search criteria", inspect.getdoc(search_cls)
            )
            for field in fields(search_cls):
                option = f"--{field.name.replace('_', '-')}"
                criteria_group.add_argument(
                    option,
                    default=argparse.SUPPRESS,
                    **_ARGPARSE_KWARGS_BY_TYPE[field.type],
                )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print otherwise",
        )


def run_job(
    parser: argparse.ArgumentParser,
    jobs: Mapping[str, Callable[..., DataFrame]],
    argv: Sequence[str] | None,
) -> None:
    """Run the job selected by the command-line arguments, then save or print its result."""
    _add_job_subparsers(parser, jobs)
    options = vars(parser.parse_args(argv))
    job_name, output_path, num_rows = (
        options.pop(name) for name in ("job", "save", "show")
    )
    _build_search_options(jobs[job_name], options)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("matchlake").setLevel(logging.INFO)
    spark = build_session()
    with temporary_steps(spark):
        result = jobs[job_name](spark, **options)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(num_rows, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    run_job(argparse.ArgumentParser(prog="matchlake", description=__doc__), JOBS, argv)
