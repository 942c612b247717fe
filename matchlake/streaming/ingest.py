"""Streaming ingestion of crawled pages into the stored tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchlake.extraction.listings import (
    ARRIVAL_ORDER,
    PAGE_ORDER,
    page_entries,
    parse_listing_pages,
)
from matchlake.extraction.matches import chosen_pages, match_rows, parse_match_pages
from matchlake.extraction.pages import FETCH_KEY, MATCH, with_kind
from matchlake.operators.joins import semi_join, anti_join
from matchlake.operators.rows import union_all
from matchlake.plans.crawl import missing_matches
from matchlake.plans.quarantine import set_aside_pages
from matchlake.plans.refresh import apply_pages, get_pending_pages
from matchlake.plans.steps import concurrently
from matchlake.plans.updates import compact_rows, drop_blocked
from matchlake.sources.scratch import materialize
from matchlake.sources.store import Store
from matchlake.sources.tables import blocked_ids
from matchlake.streaming.sinks import UpsertTable, start_query
from matchlake.website import RESULTS

WAITING_PAGES = "waiting_pages"
WANTED_MATCHES = "wanted_matches"
APPENDED_MATCHES = "appended_matches"
LATEST_RESULTS = UpsertTable("latest_results", keys=[RESULTS.key], order=["arrival"])


def _apply_parsed_pages(store: Store, pages: DataFrame) -> None:
    is_match = F.col("kind") == MATCH
    apply_pages(
        store,
        blocked_ids(store),
        *get_pending_pages(store, pages.filter(~is_match), pages.filter(is_match))
    )


def apply_waiting_pages(store: Store) -> None:
    """Apply the match pages that ``start_refresh`` buffered because their crawl batch has no listing page.

    Call this only after that crawl run has finished and the query has been stopped.
    """
    if store.has(WAITING_PAGES):
        _apply_parsed_pages(store, store.read(WAITING_PAGES))


def start_refresh(
    listing_pages: DataFrame,
    match_pages: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Refresh all three tables as the periodic update does, from streams that are each ordered by crawl batch.

    Either stream may lag, and a crawl batch may span micro-batches. Listings are applied on arrival. A match page is
    applied only if its match was in the results as of its own crawl batch, so it is buffered until the listings catch
    up. Parsed pages of the latest crawl batch also stay buffered in case that batch is incomplete.
    """
    parsed_pages = union_all(
        [parse_listing_pages(listing_pages), with_kind(parse_match_pages(match_pages))]
    )

    def process_batch(micro_batch: DataFrame) -> None:
        store.append_new(WAITING_PAGES, micro_batch, FETCH_KEY)
        buffered_pages = store.read(WAITING_PAGES)
        crawl_batch = F.col("batch")
        (latest_listing_batch,) = (
            buffered_pages.filter(F.col("kind") != MATCH)
            .select(F.max(crawl_batch))
            .first()
        )
        if latest_listing_batch is not None:
            _apply_parsed_pages(
                store, buffered_pages.filter(crawl_batch <= latest_listing_batch)
            )
            store.replace(
                WAITING_PAGES,
                buffered_pages.filter(crawl_batch >= latest_listing_batch),
            )

    return start_query(parsed_pages, store, "refresh", process_batch, every)


def start_latest_results(
    listing_pages: DataFrame,
    results: DataFrame,
    blocklist: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the latest version of each result into ``LATEST_RESULTS``, without waiting for complete listings.

    The table is initialized from ``results``. Versions are ordered by crawl position, so out-of-order and duplicate
    pages are safe.
    """
    if not store.has(LATEST_RESULTS.name):
        initial_arrival = F.array().cast("array<long>").alias("arrival")
        LATEST_RESULTS.merge(
            store,
            compact_rows(results, RESULTS, blocklist).select(
                *RESULTS.fields, initial_arrival
            ),
        )

    def process_batch(micro_batch: DataFrame) -> None:
        parsed_pages = materialize(micro_batch)
        set_aside_pages(store, parsed_pages)
        entries = page_entries(parsed_pages, RESULTS, *PAGE_ORDER)
        versions = entries.select(
            *RESULTS.fields, F.array(*ARRIVAL_ORDER).alias("arrival")
        )
        LATEST_RESULTS.merge(store, drop_blocked(versions, RESULTS, blocklist))

    return start_query(
        parse_listing_pages(listing_pages, (RESULTS,)),
        store,
        LATEST_RESULTS.name,
        process_batch,
        every,
    )


def start_append_matches(
    match_pages: DataFrame,
    results: DataFrame,
    matches: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Append each match missing at first startup to ``appended_matches`` exactly once, with its page's ``batch``.

    The stream must deliver complete crawl batches in order. Only pages of matches that are still missing are parsed.
    """
    if not store.has(WANTED_MATCHES):
        store.replace(WANTED_MATCHES, missing_matches(results, matches))

    def process_batch(micro_batch: DataFrame) -> None:
        pending_matches = store.read(WANTED_MATCHES)
        parsed_pages = materialize(
            parse_match_pages(semi_join(micro_batch, pending_matches, "mid"))
        )
        valid_pages = parsed_pages.filter(F.isnull("reason"))
        writes = [
            partial(set_aside_pages, store, parsed_pages),
            partial(
                store.append,
                APPENDED_MATCHES,
                match_rows(chosen_pages(parsed_pages), "batch"),
            ),
            partial(
                store.replace,
                WANTED_MATCHES,
                anti_join(pending_matches, valid_pages, "mid"),
            ),
        ]
        concurrently(store.spark, writes)

    return start_query(match_pages, store, APPENDED_MATCHES, process_batch, every)
