"""Initial load of an empty store from fetched pages, a page archive or a record dump."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.extraction.listings import (
    ARRIVAL_ORDER,
    page_entries,
    parse_listing_pages,
    complete_listing_entries,
)
from matchlake.extraction.matches import chosen_pages, match_rows, parse_match_pages
from matchlake.extraction.pages import DOWNLOAD
from matchlake.operators.joins import semi_join
from matchlake.operators.rows import keep_last
from matchlake.operators.sequences import add_row_number
from matchlake.plans.quarantine import check_listings, set_aside_pages
from matchlake.plans.refresh import SEEN_FETCHES, collect_batch_ids, select_fetches
from matchlake.plans.steps import concurrently
from matchlake.plans.updates import drop_blocked, mark_changed, lineage_table_name
from matchlake.schemas import DETAIL_COLUMNS
from matchlake.sources.archive import read_archive
from matchlake.sources.records import read_records
from matchlake.sources.scratch import materialize, observe_metrics
from matchlake.sources.store import Store
from matchlake.website import DETAILS, LISTING_KINDS, RESULTS, ListingKind

ARCHIVED_RESULTS = "archived_results"
REJECTED_FILES = "rejected_files"
REJECTED_RECORDS = "rejected_records"

log = logging.getLogger(__name__)


def _build_list(
    store: Store, kind: ListingKind, entries: DataFrame, blocked: DataFrame
) -> None:
    """Write the latest entry for each key that is not blocked, numbered in arrival order."""
    latest = drop_blocked(keep_last(entries, [kind.key], ARRIVAL_ORDER), kind, blocked)
    numbered = add_row_number(
        latest.withColumn("kind", F.lit(kind.name)), ["kind"], ARRIVAL_ORDER, "row_no"
    )
    store.replace(kind.table, numbered.select("row_no", *kind.fields))
    store.replace(lineage_table_name(kind), numbered.select(kind.key, *ARRIVAL_ORDER))


def bootstrap(
    store: Store, listing_pages: DataFrame, match_pages: DataFrame, blocked: DataFrame
) -> None:
    """Build the three tables from all batches in one commit. Later refreshes resume after the last batch."""
    parsed = [parse_listing_pages(listing_pages), parse_match_pages(match_pages)]
    parsed_listings, parsed_matches = concurrently(
        store.spark, [partial(materialize, pages) for pages in parsed]
    )
    latest_batch = max(collect_batch_ids(parsed_listings, parsed_matches), default=None)
    with store.transaction():
        set_aside_pages(store, parsed_listings, parsed_matches)
        states = check_listings(store, parsed_listings)
        entries = {
            kind: complete_listing_entries(parsed_listings, states, kind)
            for kind in LISTING_KINDS
        }
        concurrently(
            store.spark,
            [
                partial(_build_list, store, kind, entries[kind], blocked)
                for kind in entries
            ],
        )
        listed_ids = store.read(RESULTS.table).select(F.col(RESULTS.key).alias("mid"))
        store.replace(
            DETAILS,
            match_rows(semi_join(chosen_pages(parsed_matches), listed_ids, "mid")),
        )
        store.replace(SEEN_FETCHES, select_fetches(parsed_listings, parsed_matches))
        for kind in LISTING_KINDS:
            mark_changed(store, kind.table, latest_batch)


def backfill_from_archive(store: Store, archive_path: str) -> DataFrame:
    """Write all entries from the archive's valid pages to ``archived_results`` and return that table.

    Totals are not validated and entries are not deduplicated. Invalid files are recorded in ``rejected_files``.
    """
    reason = (
        F.when(F.isnull("listing_id") | F.isnull("page_offset"), "unknown_path")
        .when(F.col("reason") == DOWNLOAD, "unreadable")
        .otherwise(F.col("reason"))
    )
    parsed = materialize(
        parse_listing_pages(read_archive(store.spark, archive_path), (RESULTS,))
    )
    parsed = parsed.withColumn("reason", reason)
    is_valid = F.isnull("reason")
    with store.transaction():
        store.replace(
            ARCHIVED_RESULTS,
            page_entries(parsed.filter(is_valid), RESULTS, "listing_id", "page_offset"),
        )
        n_rejected = store.replace(
            REJECTED_FILES,
            parsed.filter(~is_valid).select(
                "path", "listing_id", "page_offset", "reason"
            ),
        )
    log.info("%d archived files were set aside", n_rejected)
    return store.read(ARCHIVED_RESULTS)


def import_records(store: Store, folder: str) -> DataFrame:
    """Overwrite the match table from a record dump and return it. Invalid records go to ``rejected_records``."""
    records = read_records(store.spark, folder)
    observed_records, error_metrics = observe_metrics(records, n=F.count("reason"))
    with store.transaction():
        store.replace(
            DETAILS, observed_records.filter(F.isnull("reason")).select(DETAIL_COLUMNS)
        )
        invalid_records = records.filter(F.isnotnull("reason")).select(
            "record", "reason"
        )
        # Scan the files a second time only if there are invalid records.
        store.replace(
            REJECTED_RECORDS, invalid_records.filter(F.lit(error_metrics.get["n"] > 0))
        )
    log.info("%d records were set aside", error_metrics.get["n"])
    return store.read(DETAILS)
