"""Build the crawler's request lists: URLs to fetch and to retry. This module sends no requests."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.analysis.filters import series_rows
from matchlake.extraction.listings import (
    LISTING_KEY,
    COMPLETE,
    failed_listings,
    listing_failure_reason,
    listing_states,
    filter_by_kind,
    page_counters,
    parse_listing_pages,
)
from matchlake.extraction.matches import parse_match_pages
from matchlake.functions.dates import utc_date
from matchlake.operators.joins import (
    repartition_without_coalescing,
    skew_join,
    semi_join,
    anti_join,
)
from matchlake.operators.rows import union_all
from matchlake.sources.scratch import materialize
from matchlake.website import (
    DEMO_PATH,
    MATCH_PATH,
    RESULTS,
    TOURNAMENTS,
    lookup_by_kind,
)

# The largest offset that fits in the ``listing_pages`` schema.
MAX_PAGE_OFFSET = 2**31 - 1
# Pages per block at each split level. Ten thousand of the largest blocks cover any 64-bit total.
_BLOCK_PAGES = (10**16, 10**12, 10**8, 10**4)


def _listing_url(base_url: str, offset: Column, *filters: Column) -> Column:
    """Build a listing page URL from ``kind``, ``date_from`` and ``date_to``, omitting null components."""
    return F.concat_ws(
        "",
        F.lit(base_url),
        lookup_by_kind(lambda kind: kind.path),
        F.when(offset > 0, F.concat(F.lit("offset="), offset.cast("string"))),
        F.concat(F.lit("&startDate="), F.col("date_from").cast("string")),
        F.concat(F.lit("&endDate="), F.col("date_to").cast("string")),
        *filters,
    )


def _site_filters() -> Column:
    return F.transform(
        "params",
        lambda param: F.concat(F.lit("&"), param["name"], F.lit("="), param["value"]),
    )


def _page_size() -> Column:
    return lookup_by_kind(lambda kind: kind.page_size)


def _last_page() -> Column:
    """Return the zero-based index of a listing's last page, or 0 if ``total`` is null."""
    return F.call_function("div", F.greatest("total", F.lit(1)) - 1, _page_size())


def _split_blocks(blocks: DataFrame, size: int) -> DataFrame:
    """Split each page range, from ``first`` to ``last`` inclusive, into blocks of at most ``size`` pages."""
    sub_blocks = blocks.withColumn(
        "first", F.explode(F.sequence("first", "last", F.lit(size)))
    )
    return sub_blocks.withColumn("last", F.least("last", F.col("first") + size - 1))


def _expand_pages(listings: DataFrame, base_url: str) -> DataFrame:
    """Explode listings with a ``total`` column into one row per page, adding ``page_offset, url``.

    Each listing is split into progressively smaller blocks to keep array sizes bounded. The smallest blocks are
    repartitioned across all tasks before being exploded into pages.
    """
    page_ranges = listings.withColumns(
        {"first": F.lit(0).cast("long"), "last": _last_page()}
    )
    blocks = repartition_without_coalescing(
        reduce(_split_blocks, _BLOCK_PAGES, page_ranges), "listing_id", "first"
    )
    pages = _split_blocks(blocks, 1).withColumn(
        "page_offset", F.col("first") * _page_size()
    )
    return pages.withColumn(
        "url", _listing_url(base_url, F.col("page_offset"), _site_filters())
    )


def _page_url(base_url: str, path: str, id_column: str) -> Column:
    return F.concat(F.lit(base_url), F.format_string(path, id_column))


def refresh_window(stored: DataFrame, today: date) -> DataFrame:
    """Return one row with a table's ``newest`` timestamp and the date range for the next incremental fetch.

    The latest stored day is refetched because it may have been incomplete. The window ends tomorrow because the
    site's time zone may be ahead of UTC. For an empty table, ``date_from`` is null, which means a full fetch.
    """
    max_timestamp = F.max("timestamp")
    return stored.agg(
        max_timestamp.alias("newest"),
        utc_date(max_timestamp).alias("date_from"),
        F.lit(today + timedelta(days=1)).alias("date_to"),
    )


def plan_next_crawl(
    results: DataFrame, tournaments: DataFrame, today: date, base_url: str
) -> DataFrame:
    """Return the next date range to fetch and its first-page ``url`` for each listing kind."""
    tables_by_kind = {RESULTS: results, TOURNAMENTS: tournaments}
    windows = union_all(
        refresh_window(table, today).select(F.lit(kind.name).alias("kind"), "*")
        for kind, table in tables_by_kind.items()
    )
    return windows.withColumn("url", _listing_url(base_url, F.lit(0)))


def with_totals(listings: DataFrame, pages: DataFrame) -> DataFrame:
    """Add the ``total`` from each planned listing's latest valid first page, or null if there is none."""
    first_pages = parse_listing_pages(
        pages.filter(F.col("page_offset") == 0).select(*LISTING_KEY, "fetch_id", "html")
    )
    totals = (
        first_pages.filter(F.isnull("reason"))
        .groupBy(LISTING_KEY)
        .agg(F.max_by("total", "fetch_id").alias("total"))
    )
    return listings.join(totals, LISTING_KEY, "left")


def listing_requests(listings: DataFrame, base_url: str) -> DataFrame:
    """Return the ``url`` of every page of the listings from ``with_totals``, with no limit on page count."""
    return _expand_pages(listings, base_url).select(
        "listing_id", "page_offset", "total", "url"
    )


def exceeds_max_offset() -> Column:
    """Return whether a listing's ``total`` implies page offsets too large for ``listing_pages``."""
    return _last_page() * _page_size() > MAX_PAGE_OFFSET


def overlong_listings(listings: DataFrame) -> DataFrame:
    """Return the listings from ``with_totals`` that are too long to store in full and need shorter date ranges."""
    last_offset = (_last_page() * _page_size()).alias("last_offset")
    reason = F.lit("offset_too_large").alias("reason")
    return listings.filter(exceeds_max_offset()).select(
        *LISTING_KEY, "total", last_offset, reason
    )


def refetch_requests(
    listings: DataFrame, states: DataFrame, base_url: str
) -> DataFrame:
    """Return ``listing_id, page_offset, kind, batch, reason, url`` for every page of the planned listings to retry.

    A listing is retried if ``listing_states`` does not report it as complete, unless a later batch fetched the same
    URL completely. Valid pages are refetched too, since entries will have shifted between pages. If a failed
    listing's total exceeds ``MAX_PAGE_OFFSET``, only its first page is requested, to get a fresh total; see
    ``unreachable_listings``.
    """
    valid_total = F.when(F.col("max_total") <= MAX_PAGE_OFFSET, F.col("max_total"))
    states_with_totals = states.select(
        *LISTING_KEY, "state", valid_total.alias("total")
    )
    planned = filter_by_kind(listings).withColumn(
        "address", _listing_url(base_url, F.lit(0), _site_filters())
    )
    planned = planned.join(states_with_totals, LISTING_KEY, "left").fillna(
        {"state": "unfetched"}
    )
    is_complete = F.col("state") == COMPLETE
    latest_complete = (
        planned.filter(is_complete)
        .groupBy("address")
        .agg(F.max("batch").alias("whole_in"))
    )
    to_refetch = skew_join(
        planned.filter(~is_complete), latest_complete, "address", "left"
    )
    to_refetch = to_refetch.filter(
        F.isnull("whole_in") | (F.col("whole_in") <= F.col("batch"))
    )
    offset = F.col("page_offset").cast("int")
    return _expand_pages(to_refetch, base_url).select(
        "listing_id", offset, "kind", "batch", listing_failure_reason(), "url"
    )


def unreachable_listings(listings: DataFrame, states: DataFrame) -> DataFrame:
    """Return failed listings that ``refetch_requests`` cannot fully request: ``no_address`` or ``absurd_total``."""
    failed = states.filter(F.col("state") != COMPLETE).select(*LISTING_KEY, "max_total")
    unreachable_by_reason = {
        "no_address": anti_join(failed, listings, LISTING_KEY),
        "absurd_total": failed.filter(F.col("max_total") > MAX_PAGE_OFFSET),
    }
    return union_all(
        df.withColumn("obstacle", F.lit(reason))
        for reason, df in unreachable_by_reason.items()
    )


def missing_matches(results: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the distinct ``mid`` of every result that has no stored match details."""
    result_ids = results.select(F.col("matchid").alias("mid")).distinct()
    return result_ids.join(matches.select("mid").distinct(), "mid", "anti")


def match_requests(results: DataFrame, matches: DataFrame, base_url: str) -> DataFrame:
    """Return ``matchid, url`` for the match pages that still need to be fetched."""
    return (
        missing_matches(results, matches)
        .toDF("matchid")
        .withColumn("url", _page_url(base_url, MATCH_PATH, "matchid"))
    )


def demo_requests(matches: DataFrame, base_url: str) -> DataFrame:
    """Return ``mid, demoid, url`` for the demo recording of every stored match that has one."""
    demos = (
        series_rows(matches)
        .filter(F.isnotnull("demoid"))
        .select("mid", "demoid")
        .distinct()
    )
    return demos.withColumn("url", _page_url(base_url, DEMO_PATH, "demoid"))


def listings_to_refetch(pages: DataFrame) -> DataFrame:
    """Return the fetched listings that are not complete, with their failure reasons."""
    return failed_listings(listing_states(materialize(page_counters(pages))))


def stuck_matches(
    results: DataFrame, matches: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return missing matches whose fetches all failed, with the fetch count, batch range and latest failure reason.

    Every run retries these matches, so persistent failures are candidates for the ID blocklist.
    """
    fetches = semi_join(
        pages.select("mid", "batch", "fetch_id", "html"),
        missing_matches(results, matches),
        "mid",
    )
    return (
        parse_match_pages(fetches)
        .groupBy("mid")
        .agg(
            F.every(F.isnotnull("reason")).alias("stuck"),
            F.count("*").alias("n_fetches"),
            F.min("batch").alias("first_batch"),
            F.max("batch").alias("last_batch"),
            F.max_by("reason", F.struct("batch", "fetch_id")).alias("last_reason"),
        )
        .filter("stuck")
        .drop("stuck")
    )
