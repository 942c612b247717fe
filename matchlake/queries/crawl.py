"""Queries that tell the crawler what to fetch."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.extraction.listings import listing_states, page_counters
from matchlake.plans import crawl
from matchlake.queries.inputs import BASE_URL, CRAWL_DAY, output_store, table, tables
from matchlake.queries.terms import to_timestamp
from matchlake.sources.scratch import materialize, materialize_measured

log = logging.getLogger(__name__)

PLAN_NEXT_CRAWL_SQL = f"""
    SELECT kind, newest, {to_timestamp("newest")}::DATE AS date_from, DATE '{CRAWL_DAY}' + 1 AS date_to,
        concat('{BASE_URL}', path, '&startDate=' || date_from, '&endDate=', date_to) AS url
    FROM (
        SELECT 'results' AS kind, '/results?' AS path, max(timestamp) AS newest FROM match_results
        UNION ALL SELECT 'tournaments', '/events/archive?', max(timestamp) FROM tournaments)"""


def plan_next_crawl(
    spark: SparkSession,
    data_dir: str,
    today: date = CRAWL_DAY,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Return the date range and first page URL of each listing for the next incremental crawl."""
    return crawl.plan_next_crawl(
        *tables(spark, data_dir, "match_results", "tournaments"), today, base_url
    )


def listing_requests(
    spark: SparkSession,
    data_dir: str,
    base_url: str = BASE_URL,
    out_dir: str | None = None,
) -> DataFrame:
    """Return all page URLs of the planned listings; also record listings too long to store in ``overlong_listings``."""
    listings = crawl.with_totals(*tables(spark, data_dir, "listings", "listing_pages"))
    listings, metrics = materialize_measured(
        listings, overlong=F.count_if(crawl.exceeds_max_offset())
    )
    store = output_store(spark, out_dir)
    if metrics["overlong"] or store.has("overlong_listings"):
        store.replace("overlong_listings", crawl.overlong_listings(listings))
        log.warning(
            "%d listings are too long to be stored; see overlong_listings in %s",
            metrics["overlong"],
            store.root,
        )
    return crawl.listing_requests(listings, base_url)


MATCH_REQUESTS_SQL = f"""
    SELECT DISTINCT matchid, '{BASE_URL}/matches/' || matchid || '/aaaa' AS url
    FROM match_results WHERE matchid NOT IN (SELECT mid FROM match_details)"""


def match_requests(
    spark: SparkSession, data_dir: str, base_url: str = BASE_URL
) -> DataFrame:
    """Return the URLs of listed matches that have no stored details."""
    return crawl.match_requests(
        *tables(spark, data_dir, "match_results", "match_details"), base_url
    )


DEMO_REQUESTS_SQL = f"""
    SELECT DISTINCT mid, demoid, '{BASE_URL}/download/demo/' || demoid AS url
    FROM match_details WHERE map = 'all' AND demoid IS NOT NULL"""


def demo_requests(
    spark: SparkSession, data_dir: str, base_url: str = BASE_URL
) -> DataFrame:
    """Return the demo download URLs for stored matches."""
    return crawl.demo_requests(table(spark, data_dir, "match_details"), base_url)


def listings_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched listings that failed validation, with the reason for each."""
    return crawl.listings_to_refetch(table(spark, data_dir, "listing_pages"))


def refetch_requests(
    spark: SparkSession,
    data_dir: str,
    base_url: str = BASE_URL,
    out_dir: str | None = None,
) -> DataFrame:
    """Return URLs to complete invalid or unfetched listings; record unreachable ones in ``unreachable_listings``."""
    listings, pages = tables(spark, data_dir, "listings", "listing_pages")
    states = materialize(listing_states(materialize(page_counters(pages))))
    store = output_store(spark, out_dir)
    if n_listings := store.replace(
        "unreachable_listings", crawl.unreachable_listings(listings, states)
    ):
        log.warning(
            "%d listings cannot be requested in full; see unreachable_listings in %s",
            n_listings,
            store.root,
        )
    return crawl.refetch_requests(listings, states, base_url)


def stuck_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing matches whose pages failed on every attempt, as candidates for the blocklist."""
    return crawl.stuck_matches(
        *tables(spark, data_dir, "match_results", "match_details", "match_pages")
    )
