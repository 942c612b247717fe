"""Quarantine invalid pages and listings with a rejection reason, so that a bad page never fails a job.

These writes are idempotent, so a job can safely run them before committing its main output.
"""

from pyspark.sql import DataFrame

from matchlake.extraction.listings import (
    LISTING_KEY,
    failed_listings,
    listing_states,
    parse_listing_pages,
)
from matchlake.extraction.matches import validate_match_pages
from matchlake.extraction.pages import FETCH_KEY, rejections, with_kind
from matchlake.operators.joins import anti_join
from matchlake.operators.rows import union_all
from matchlake.sources.scratch import materialize
from matchlake.sources.store import Store

REJECTED_PAGES = "rejected_pages"
REJECTED_LISTINGS = "rejected_listings"
QUARANTINE = "quarantine"


def set_aside_pages(store: Store, *parsed: DataFrame) -> None:
    """Record the parsed pages that failed validation in ``rejected_pages``."""
    store.append_new(
        REJECTED_PAGES, union_all(map(rejections, parsed)).distinct(), FETCH_KEY
    )


def check_listings(store: Store, parsed: DataFrame) -> DataFrame:
    """Return the listing states for the parsed pages and record failed listings in ``rejected_listings``.

    A previously rejected listing is removed from that table once additional pages complete it.
    """
    states = materialize(listing_states(parsed))
    rejected = failed_listings(states)
    if store.has(REJECTED_LISTINGS):
        rejected = anti_join(
            store.read(REJECTED_LISTINGS), states, LISTING_KEY
        ).unionByName(rejected)
    store.replace(REJECTED_LISTINGS, rejected)
    return states


def quarantine_pages(
    store: Store, listing_pages: DataFrame, match_pages: DataFrame
) -> int:
    """Copy invalid pages and their ``html`` to ``quarantine``, and return the number of newly added pages.

    The HTML is joined back onto the few rejected pages to avoid carrying it through the parser for every page.
    """
    parsed = [parse_listing_pages(listing_pages), validate_match_pages(match_pages)]
    rejected = materialize(union_all(map(rejections, parsed)).distinct())
    raw_pages = union_all(
        with_kind(pages).select(*FETCH_KEY, "html")
        for pages in (listing_pages, match_pages)
    )
    return store.append_new(QUARANTINE, rejected.join(raw_pages, FETCH_KEY), FETCH_KEY)
