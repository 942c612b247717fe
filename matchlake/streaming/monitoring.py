"""Streaming metrics for monitoring a running crawl."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchlake.extraction.listings import (
    LISTING_KEY,
    listing_states,
    page_counters,
    page_entries,
    parse_listing_pages,
)
from matchlake.extraction.matches import validate_match_pages
from matchlake.extraction.pages import DOWNLOAD, MATCH, SERVER_ERROR
from matchlake.functions.dates import SECONDS_PER_HOUR, floor_div
from matchlake.operators.joins import tiled_join, semi_join
from matchlake.operators.rows import union_all
from matchlake.sources.scratch import materialize_measured
from matchlake.sources.store import Store
from matchlake.streaming.sinks import (
    HistoryTable,
    UpsertTable,
    start_aggregate_sink,
    start_query,
)
from matchlake.website import RESULTS

CRAWL_HEALTH = UpsertTable("crawl_health", keys=["kind", "window_start"])
LISTING_PROGRESS = UpsertTable("listing_progress", keys=LISTING_KEY)
FETCH_DELAYS = "fetch_delays"
_PAGE_COUNTERS = "page_counters"
_MATCH_FETCH_HISTORY = HistoryTable("match_fetches")


def start_crawl_health(
    listing_pages: DataFrame,
    match_pages: DataFrame,
    store: Store,
    length: str = "10 minutes",
    every: str | None = None,
) -> StreamingQuery:
    """Maintain page, failure and byte counts in ``CRAWL_HEALTH`` per page kind and fetch-time window."""
    columns = [
        "fetched_at",
        F.coalesce(F.octet_length("html"), F.lit(0)).alias("bytes"),
        "html",
    ]
    parsed_dfs = [
        parse_listing_pages(listing_pages.select("kind", *columns)),
        validate_match_pages(match_pages.select(F.lit(MATCH).alias("kind"), *columns)),
    ]
    reason = F.col("reason")
    metrics = {
        "pages": F.count("*"),
        "failed_downloads": F.count_if(reason == DOWNLOAD),
        "server_errors": F.count_if(reason == SERVER_ERROR),
        "unusable": F.count_if(~reason.isin(DOWNLOAD, SERVER_ERROR)),
        "html_bytes": F.sum("bytes"),
    }
    health_df = (
        union_all(
            pages.select("kind", "fetched_at", "bytes", reason) for pages in parsed_dfs
        )
        .groupBy("kind", F.window("fetched_at", length))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("kind", F.col("window.start").alias("window_start"), *metrics)
    )
    return start_aggregate_sink(health_df, store, CRAWL_HEALTH, every)


def start_listing_progress(
    listing_pages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert a listing's row into ``LISTING_PROGRESS`` whenever new pages change it.

    The expected offsets depend on the maximum total, which a later page may increase. Every page's counter is
    therefore stored, and the state of each listing in a micro-batch is recomputed.
    """

    def process_batch(micro_batch: DataFrame) -> None:
        micro_batch, metrics = materialize_measured(micro_batch, first=F.min("batch"))
        is_recent = F.col("batch") >= metrics["first"]
        store.append(_PAGE_COUNTERS, micro_batch)
        states = listing_states(
            semi_join(
                store.read(_PAGE_COUNTERS).filter(is_recent), micro_batch, LISTING_KEY
            )
        )
        progress = states.select(
            *LISTING_KEY,
            F.col("max_total").alias("total"),
            "n_expected",
            "n_received",
            "state",
        )
        if store.has(LISTING_PROGRESS.name):
            progress = progress.subtract(LISTING_PROGRESS.read(store).filter(is_recent))
        LISTING_PROGRESS.merge(store, progress)

    return start_query(
        page_counters(listing_pages), store, LISTING_PROGRESS.name, process_batch, every
    )


def start_fetch_delays(
    listing_pages: DataFrame,
    match_pages: DataFrame,
    store: Store,
    within_hours: int = 12,
    every: str | None = None,
) -> StreamingQuery:
    """Join results pages to downloads of their matches up to ``within_hours`` later and append to ``fetch_delays``.

    Listing entries and downloads are partitioned into periods as long as the maximum delay. A download can only match
    an entry in the same or the previous period, so a micro-batch reads only its own and adjacent partitions. The join
    is spread across tasks to handle skew from matches that are listed and fetched repeatedly.
    """
    max_delay_micros = within_hours * SECONDS_PER_HOUR * 1_000_000
    parsed_listings = parse_listing_pages(
        listing_pages.select("fetch_id", "kind", "fetched_at", "html"), (RESULTS,)
    )
    sources = {
        False: page_entries(
            parsed_listings, RESULTS, "fetch_id", "fetched_at"
        ).withColumnRenamed(RESULTS.key, "mid"),
        True: match_pages.filter(F.isnotnull("html")),
    }
    fetch_micros = F.unix_micros("fetched_at")
    period = F.col("period")
    is_download = F.col("is_download")
    time_cols = [
        fetch_micros.alias("at"),
        floor_div(fetch_micros, max_delay_micros).alias("period"),
    ]
    fetches = union_all(
        df.select("mid", "fetch_id", *time_cols, F.lit(flag).alias("is_download"))
        for flag, df in sources.items()
    )

    def compute_delays(entries: DataFrame, downloads: DataFrame) -> DataFrame:
        entries = entries.filter(~is_download).select("mid", period, "fetch_id", "at")
        downloads = downloads.filter(is_download).select(
            "mid", F.explode(F.array(period - 1, period)), "fetch_id", "at"
        )
        candidates = tiled_join(
            entries.toDF("mid", "period", "listing_fetch_id", "listed_at"),
            downloads.toDF("mid", "period", "match_fetch_id", "downloaded_at"),
            ["mid", "period"],
        )
        delay = F.col("downloaded_at") - F.col("listed_at")
        matched = candidates.filter(delay.between(0, max_delay_micros))
        return matched.select(
            "listing_fetch_id",
            "match_fetch_id",
            "mid",
            floor_div(delay, 1000).alias("delay_ms"),
        )

    def process_batch(micro_batch: DataFrame) -> None:
        new_fetches, periods = _MATCH_FETCH_HISTORY.add(store, micro_batch)
        history = _MATCH_FETCH_HISTORY.read(
            store, {index + offset for index in periods for offset in (-1, 0, 1)}
        )
        old_fetches = history.select(new_fetches.columns).subtract(new_fetches)
        store.append(
            FETCH_DELAYS,
            compute_delays(new_fetches, history).union(
                compute_delays(old_fetches, new_fetches)
            ),
        )

    return start_query(fetches, store, FETCH_DELAYS, process_batch, every)
