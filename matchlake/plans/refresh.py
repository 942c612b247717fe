"""Periodic incremental refresh: apply crawl batches to the stored tables in order.

All pending pages are parsed in one pass. Each batch is then committed atomically with its table changes, its
``run_log`` rows and its ``seen_fetches`` rows, so a restart resumes after the last committed batch.

A refresh may run while a crawl is still writing. When more pages arrive for a batch, the batch is reprocessed with
them. If a later batch has already changed the list table, the listings containing those pages are *late* and are
applied as a separate update. It upserts their entries without overwriting rows that come later in crawl order.
"""

import logging
from collections.abc import Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.extraction.listings import (
    LISTING_KEY,
    filter_by_kind,
    parse_listing_pages,
    complete_listing_entries,
)
from matchlake.extraction.matches import parse_match_pages
from matchlake.extraction.pages import FETCH_KEY, with_kind
from matchlake.operators.joins import semi_join, anti_join
from matchlake.operators.rows import union_all
from matchlake.plans.quarantine import check_listings, set_aside_pages
from matchlake.plans.steps import concurrently
from matchlake.plans.updates import (
    DetailsUpdate,
    ListUpdate,
    last_batch,
    read_rows_with_lineage,
)
from matchlake.sources.scratch import (
    materialize,
    materialize_measured,
    create_small_table,
)
from matchlake.sources.store import Store
from matchlake.sources.tables import blocked_ids, read_pages
from matchlake.website import (
    DETAILS,
    LISTING_KINDS,
    RESULTS,
    ListingKind,
    lookup_by_kind,
)

RUN_LOG = "run_log"
SEEN_FETCHES = "seen_fetches"
_RUN_LOG_SCHEMA = "batch long, table_name string, new_rows long, n_rows long, n_ids long, late boolean, store_version long"

log = logging.getLogger(__name__)


def collect_batch_ids(*pages: DataFrame) -> list[int]:
    """Return the sorted, distinct batch IDs of the given pages."""
    return sorted(
        union_all(df.select("batch") for df in pages)
        .select(F.collect_set("batch"))
        .first()[0]
    )


def select_fetches(*pages: DataFrame) -> DataFrame:
    """Select ``kind, fetch_id, batch`` from listing pages and match pages."""
    return union_all(with_kind(df).select(*FETCH_KEY, "batch") for df in pages)


def _is_late(store: Store) -> Column:
    """Return whether a page is a listing page from before the last batch that changed its list table."""
    latest_batch = lookup_by_kind(
        lambda kind: F.lit(last_batch(store, kind.table)).cast("long")
    )
    return (F.col("batch") < latest_batch).eqNullSafe(True)


def _get_pending_listing_pages(
    store: Store, pages: DataFrame, late: Column
) -> tuple[DataFrame, list[int], int | None]:
    """Return the pending pages, the batches with unseen pages, and the first batch with an unseen ``late`` page."""
    unseen, metrics = materialize_measured(
        pages.select("fetch_id", *LISTING_KEY).join(
            store.read(SEEN_FETCHES), FETCH_KEY, "anti"
        ),
        batches=F.collect_set("batch"),
        first_late=F.min(F.when(late, F.col("batch"))),
    )
    pending = batch_pages = pages.filter(F.col("batch").isin(metrics["batches"]))
    if metrics["first_late"] is not None:
        pending = batch_pages.filter(~late).unionByName(
            semi_join(batch_pages.filter(late), unseen, LISTING_KEY)
        )
    return pending, metrics["batches"], metrics["first_late"]


def _get_pending_match_pages(
    store: Store,
    pages: DataFrame,
    listing_batches: list[int],
    first_late_batch: int | None,
) -> DataFrame:
    unseen = select_fetches(pages).join(store.read(SEEN_FETCHES), FETCH_KEY, "anti")
    in_pending_batch = F.col("batch").isin(listing_batches + collect_batch_ids(unseen))
    if first_late_batch is None:
        return pages.filter(in_pending_batch)
    later_pages = pages.filter(~in_pending_batch & (F.col("batch") > first_late_batch))
    skipped_ids = materialize(
        anti_join(later_pages.select("mid").distinct(), store.read(DETAILS), "mid")
    )
    return pages.filter(in_pending_batch).unionByName(
        semi_join(later_pages, skipped_ids, "mid")
    )


def get_pending_pages(
    store: Store, listing_pages: DataFrame, *match_pages: DataFrame
) -> list[DataFrame]:
    """Return the listing pages and, if provided, the match pages that a refresh must process.

    Any batch with an unseen page is included in full, because new pages can complete a listing and so add a match.
    For a late batch, only the listings with an unseen page are included. These may reference matches whose pages
    were skipped in later batches, so those later pages are reprocessed for all matches without stored details.
    """
    if not store.has(SEEN_FETCHES):
        return [listing_pages, *match_pages]
    pending_listing_pages, *batch_info = _get_pending_listing_pages(
        store, listing_pages, _is_late(store)
    )
    return [
        pending_listing_pages,
        *(_get_pending_match_pages(store, pages, *batch_info) for pages in match_pages),
    ]


def _apply_batches(
    store: Store,
    updates: Sequence[ListUpdate | DetailsUpdate],
    fetches: DataFrame,
    batches: list[int],
) -> None:
    def build_log_row(batch: int, update: ListUpdate | DetailsUpdate) -> tuple:
        latest_batch = last_batch(store, update.table)
        is_late = latest_batch is not None and batch < latest_batch
        return (
            batch,
            update.table,
            update.new_rows.get(batch, 0),
            *update.size_after(batch),
            is_late,
            store.version,
        )

    log_rows = [build_log_row(batch, update) for batch in batches for update in updates]
    metadata_tables = {
        RUN_LOG: create_small_table(store.spark, log_rows, _RUN_LOG_SCHEMA),
        SEEN_FETCHES: fetches.hint("rebalance"),
    }
    writes = [
        partial(store.stage, name, df.withColumn("of", F.col("batch")), "of")
        for name, df in metadata_tables.items()
    ]
    append_log, append_fetches, *_ = concurrently(
        store.spark, [*writes, *(update.stage for update in updates)]
    )
    for batch, batch_log_rows in groupby(log_rows, itemgetter(0)):
        with store.transaction():
            concurrently(
                store.spark,
                [
                    partial(update.write, batch)
                    for update in updates
                    if batch in update.new_rows
                ],
            )
            append_log(batch)
            append_fetches(batch)
        for log_row in batch_log_rows:
            log.info(
                "batch %d: %s has %d new rows, and now %d rows with %d keys",
                *log_row[:5],
            )


def apply_pages(
    store: Store,
    blocked: DataFrame,
    listing_pages: DataFrame,
    match_pages: DataFrame | None,
    kinds: tuple[ListingKind, ...] = LISTING_KINDS,
    continuing: bool = True,
) -> None:
    """Apply pending pages to the list tables of the given kinds, then to the match details.

    The pages must be the parsed and materialized output of ``get_pending_pages``. If ``continuing`` is true, the
    last batch that changed a list table may still be receiving pages, so it is applied even without another new key.
    """
    pages = [listing_pages] if match_pages is None else [listing_pages, match_pages]
    if not (batches := collect_batch_ids(*pages)):
        return
    with store.transaction():
        checks = [
            partial(check_listings, store, listing_pages),
            partial(set_aside_pages, store, *pages),
        ]
        states, _ = concurrently(store.spark, checks)

    def plan_update(kind: ListingKind) -> ListUpdate:
        open_batch = last_batch(store, kind.table) if continuing else None
        return ListUpdate(
            store,
            kind,
            complete_listing_entries(listing_pages, states, kind),
            blocked,
            open_batch,
        )

    list_updates = dict(
        zip(
            kinds,
            concurrently(store.spark, [partial(plan_update, kind) for kind in kinds]),
        )
    )
    details_updates = (
        []
        if match_pages is None
        else [DetailsUpdate(store, match_pages, list_updates[RESULTS])]
    )
    _apply_batches(
        store,
        [*list_updates.values(), *details_updates],
        select_fetches(*pages),
        batches,
    )


def read_update_log(store: Store) -> DataFrame:
    """Read the raw ``run_log`` metrics, one row per run, batch and table. ``store_version`` gives the run order.

    ``late`` flags updates to a list table that a later batch had already changed.
    """
    return (
        store.read(RUN_LOG)
        if store.has(RUN_LOG)
        else create_small_table(store.spark, [], _RUN_LOG_SCHEMA)
    )


def run_log(store: Store) -> DataFrame:
    """Return ``new_rows`` and the resulting row and distinct key counts per applied batch and table.

    If a batch was applied in several runs, the table counts come from the last run with new rows, or else the first.
    """
    priority = F.when(F.col("new_rows") > 0, 1).otherwise(-1) * F.col("store_version")
    table_counts = [
        F.max_by(column, priority).alias(column) for column in ("n_rows", "n_ids")
    ]
    return (
        read_update_log(store)
        .groupBy("batch", "table_name")
        .agg(F.sum("new_rows").alias("new_rows"), *table_counts)
    )


def refresh_list(
    store: Store, kind: ListingKind, pages: DataFrame, blocked: DataFrame
) -> None:
    """Refresh the stored results or tournaments from fetched listing pages.

    A batch with no new keys is not written to the table, even if it contains updates to existing rows.
    """
    (pending,) = get_pending_pages(store, filter_by_kind(pages, (kind,)))
    apply_pages(
        store,
        blocked,
        materialize(parse_listing_pages(pending, (kind,))),
        match_pages=None,
        kinds=(kind,),
    )


def merge_late_listings(store: Store, pages: DataFrame, blocked: DataFrame) -> None:
    """Merge late-arriving listings from finished crawl runs into the results and tournaments tables.

    In each batch, the complete listings with an unseen page form one update. The update is merged if it contains a
    new key, with conflicts resolved by crawl order, and is dropped otherwise. Redelivered pages have no effect.
    """
    pending = filter_by_kind(pages)
    if store.has(SEEN_FETCHES):
        pending, *_ = _get_pending_listing_pages(store, pending, late=F.lit(True))
    apply_pages(
        store,
        blocked,
        materialize(parse_listing_pages(pending)),
        match_pages=None,
        continuing=False,
    )


def catch_up(spark: SparkSession, listing_pages: str, store_folder: str) -> DataFrame:
    """Backfill a store from a directory of historical listing pages and return the log rows for those updates."""
    store = Store(spark, store_folder)
    start_version = store.version
    merge_late_listings(
        store, read_pages(spark, listing_pages, "listing_pages"), blocked_ids(store)
    )
    return (
        read_update_log(store)
        .filter(F.col("store_version") >= start_version)
        .drop("store_version")
    )


def read_list_entries(store: Store) -> DataFrame:
    """Union both list tables, returning ``kind, id``, the current row's source ``fetch_id`` (if any) and its fields."""
    return union_all(
        read_rows_with_lineage(store, kind).select(
            F.lit(kind.name).alias("kind"),
            F.col(kind.key).alias("id"),
            "fetch_id",
            *(name for name in kind.fields if name != kind.key),
        )
        for kind in LISTING_KINDS
    )


def refresh_all(
    spark: SparkSession, listing_pages: str, match_pages: str, store_folder: str
) -> DataFrame:
    """Refresh all three stored tables from the listing and match page directories, and return the run log."""
    store = Store(spark, store_folder)
    listing_df = filter_by_kind(read_pages(spark, listing_pages, "listing_pages"))
    listing_df, match_df = get_pending_pages(
        store, listing_df, read_pages(spark, match_pages, "match_pages")
    )
    parsed = [parse_listing_pages(listing_df), parse_match_pages(match_df)]
    apply_pages(
        store,
        blocked_ids(store),
        *concurrently(spark, [partial(materialize, pages) for pages in parsed]),
    )
    return run_log(store)
