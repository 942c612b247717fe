"""Audit the outcome of each fetched page in the periodic update, so that no page is silently dropped."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.extraction.listings import (
    LISTING_KEY,
    COMPLETE,
    listing_states,
    parse_listing_pages,
    complete_listing_entries,
)
from matchlake.extraction.matches import chosen_pages, n_match_rows, parse_match_pages
from matchlake.extraction.pages import FETCH_KEY, with_kind
from matchlake.operators.joins import skew_join
from matchlake.plans.steps import concurrently
from matchlake.plans.updates import ListUpdate
from matchlake.sources.scratch import materialize
from matchlake.sources.store import Store
from matchlake.website import (
    DETAILS,
    LISTING_KINDS,
    RESULTS,
    ListingKind,
    lookup_by_kind,
)

APPLIED = "applied"


def _entries(pages: DataFrame, row_count_col: str, **skip_rules: Column) -> DataFrame:
    """Label each page with its first matching skip rule, or as applied with its row count if none matches."""
    skip_rules = {"bad_page": F.isnotnull("reason"), **skip_rules}
    outcome = F.coalesce(
        *(F.when(condition, name) for name, condition in skip_rules.items()),
        F.lit(APPLIED)
    )
    n_rows = F.when(outcome == APPLIED, F.col(row_count_col)).otherwise(0).cast("long")
    return with_kind(pages).select(
        *FETCH_KEY, "batch", outcome.alias("outcome"), n_rows.alias("n_rows")
    )


def _match_page_outcomes(
    pages: DataFrame, matches: DataFrame, results_update: ListUpdate
) -> DataFrame:
    """Classify a match's pages against the one selected from the first batch where it is listed with a valid page."""
    chosen = chosen_pages(results_update.listed_by_then(pages, "mid")).select(
        "mid", "batch", "fetch_id"
    )
    stored = matches.select("mid", F.lit(True).alias("stored")).distinct()
    joined = skew_join(
        pages,
        stored.join(chosen.toDF("mid", "chosen_in", "chosen_fetch"), "mid", "full"),
        "mid",
        "left",
    )
    return _entries(
        joined,
        "match_rows",
        already_stored=F.col("stored") | (F.col("chosen_in") < F.col("batch")),
        not_listed=~F.col("chosen_in").eqNullSafe(F.col("batch")),
        superseded=F.col("chosen_fetch") != F.col("fetch_id"),
    )


def audit_fetches(
    store: Store, listing_pages: DataFrame, match_pages: DataFrame, blocked: DataFrame
) -> DataFrame:
    """Dry-run the update and return ``kind, fetch_id, batch, outcome, n_rows`` per fetch. The store is not modified.

    A page that is not ``applied`` is a ``bad_page``, or in a ``broken_listing``, or in a batch with ``nothing_new``; or
    its match is ``already_stored``, ``not_listed`` as of its batch, or fetched again in that batch (``superseded``).
    """
    parsed = [
        parse_listing_pages(listing_pages),
        parse_match_pages(match_pages).select(
            "mid", "fetch_id", "batch", "reason", n_match_rows().alias("match_rows")
        ),
    ]
    parsed_listings, parsed_matches = concurrently(
        store.spark, [partial(materialize, pages) for pages in parsed]
    )
    states = materialize(listing_states(parsed_listings))

    def plan_update(kind: ListingKind) -> ListUpdate:
        return ListUpdate(
            store,
            kind,
            complete_listing_entries(parsed_listings, states, kind),
            blocked,
        )

    updates = dict(
        zip(
            LISTING_KINDS,
            concurrently(
                store.spark, [partial(plan_update, kind) for kind in LISTING_KINDS]
            ),
        )
    )
    listing_outcomes = _entries(
        skew_join(parsed_listings, states, LISTING_KEY),
        "n_entries",
        broken_listing=F.col("state") != COMPLETE,
        nothing_new=~lookup_by_kind(
            lambda kind: F.col("batch").isin(list(updates[kind].new_rows))
        ),
    )
    return listing_outcomes.union(
        _match_page_outcomes(parsed_matches, store.read(DETAILS), updates[RESULTS])
    ).distinct()
