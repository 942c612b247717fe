"""Backfill the match table with the details of listed matches.

Missing matches are always derived from the stored tables, so these jobs are safe to rerun at any time, and a
match whose page failed is retried on the next run.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.extraction.matches import (
    chosen_pages,
    has_series_lines,
    match_rows,
    parse_match_pages,
)
from matchlake.operators.joins import skew_join, semi_join, anti_join
from matchlake.operators.rows import keep_last
from matchlake.plans.crawl import missing_matches
from matchlake.plans.quarantine import set_aside_pages
from matchlake.sources.scratch import materialize, materialize_measured, observe_metrics
from matchlake.sources.store import Store
from matchlake.sources.tables import spread
from matchlake.website import DETAILS, RESULTS

log = logging.getLogger(__name__)


class BackfillProgress(NamedTuple):
    """Counts of matches processed, stored from a valid page, and missing at the start of the backfill."""

    done: int
    stored: int
    missing: int


def _find_missing(store: Store) -> tuple[DataFrame, int]:
    missing, metrics = materialize_measured(
        missing_matches(store.read(RESULTS.table), store.read(DETAILS)), n=F.count("*")
    )
    log.info("%d listed matches have no details", metrics["n"])
    return missing, metrics["n"]


def append_matches(store: Store, pages: DataFrame) -> int:
    """Append each match's selected page and quarantine failed pages in one commit. Return the appended match count."""
    parsed = materialize(parse_match_pages(pages))
    rows, observation = observe_metrics(
        match_rows(chosen_pages(parsed), "pos"), matches=F.count_if(F.col("pos") == 0)
    )
    with store.transaction():
        set_aside_pages(store, parsed)
        store.append(DETAILS, rows.drop("pos"))
    return observation.get["matches"]


def refresh_matches(store: Store, pages: DataFrame) -> BackfillProgress:
    """Append every missing match that has a valid page in one commit. Only pages of missing matches are parsed."""
    missing, n_missing = _find_missing(store)
    n_stored = (
        append_matches(store, semi_join(pages, missing, "mid")) if n_missing else 0
    )
    return BackfillProgress(n_missing, n_stored, n_missing)


def backfill_matches(
    store: Store, pages: DataFrame, portion_matches: int = 5_000_000
) -> Iterator[BackfillProgress]:
    """Append the missing matches in chunks, yielding progress after each commit.

    If the caller stops early or the cluster fails, the next run processes only the matches that are still missing.
    """
    missing, n_missing = _find_missing(store)
    if not n_missing:
        return
    missing = missing.withColumn(
        "portion",
        F.pmod(F.xxhash64("mid"), F.lit(math.ceil(n_missing / portion_matches))),
    )
    pending_pages = materialize(skew_join(pages, missing, "mid"), sliced_by="portion")
    n_processed = n_stored = 0
    for chunk_id, chunk_size in sorted(missing.groupBy("portion").count().collect()):
        n_stored += append_matches(
            store, spread(pending_pages.filter(F.col("portion") == chunk_id))
        )
        n_processed += chunk_size
        log.info(
            "%d of %d missing matches done, %d stored", n_processed, n_missing, n_stored
        )
        yield BackfillProgress(n_processed, n_stored, n_missing)


def backfill_status(
    missing: DataFrame, matches: DataFrame, pages: DataFrame
) -> DataFrame:
    """Label previously missing matches as ``stored`` (with row and line counts), ``failed`` or ``unfetched``."""
    stored = matches.groupBy("mid").agg(
        F.count("*").alias("n_rows"), F.sum(F.array_size("stats.pid")).alias("n_lines")
    )
    fetched = pages.select("mid", F.lit(True).alias("fetched")).distinct()
    status = (
        F.when(F.isnotnull("n_rows"), "stored")
        .when(F.col("fetched"), "failed")
        .otherwise("unfetched")
    )
    joined = missing.join(stored, "mid", "left").join(fetched, "mid", "left")
    return joined.select("mid", status.alias("status"), "n_rows", "n_lines").fillna(0)


def find_matches_without_scoreboards(matches: DataFrame) -> DataFrame:
    """Return the ``mid`` of each stored match with no scoreboard lines in any of its rows."""
    max_line_counts = matches.groupBy("mid").agg(
        F.max(F.array_size("stats.pid")).alias("lines")
    )
    return max_line_counts.filter(F.col("lines") == 0).select("mid")


def fill_missing_scoreboards(store: Store, pages: DataFrame) -> DataFrame:
    """Reload matches that lack a scoreboard from their latest valid page with a series scoreboard, in one commit.

    Returns the current rows of all matches that initially lacked a scoreboard, whether or not they were replaced.
    """
    stored = store.read(DETAILS)
    incomplete_ids = materialize(find_matches_without_scoreboards(stored))
    parsed = parse_match_pages(semi_join(pages, incomplete_ids, "mid"))
    latest = keep_last(
        parsed.filter(has_series_lines()), ["mid"], ["batch", "fetch_id"]
    )
    replacements, metrics = materialize_measured(latest, matches=F.count("*"))
    if metrics["matches"]:
        store.replace(
            DETAILS,
            anti_join(stored, replacements, "mid").unionByName(
                match_rows(replacements)
            ),
        )
    log.info("%d matches got their scoreboards", metrics["matches"])
    return semi_join(store.read(DETAILS), incomplete_ids, "mid")
