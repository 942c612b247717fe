"""Read-only comparisons of fetched listings with the stored list tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.extraction.listings import (
    ARRIVAL_ORDER,
    listing_states,
    parse_listing_pages,
    complete_listing_entries,
)
from matchlake.functions.dates import utc_date
from matchlake.operators.joins import skew_join
from matchlake.operators.rows import keep_first, union_all
from matchlake.operators.sequences import number_runs
from matchlake.sources.scratch import materialize
from matchlake.website import LISTING_KINDS, RESULTS, TOURNAMENTS, ListingKind


def _parse_complete_listings(
    pages: DataFrame, kinds: tuple[ListingKind, ...]
) -> list[DataFrame]:
    """Return the entries of complete listings for each kind, parsing the pages only once."""
    parsed = materialize(parse_listing_pages(pages, kinds))
    states = materialize(listing_states(parsed))
    return [complete_listing_entries(parsed, states, kind) for kind in kinds]


def _preview_kind(
    kind: ListingKind, entries: DataFrame, stored: DataFrame, blocked: DataFrame
) -> DataFrame:
    key = F.col(kind.key).alias("id")
    fields = F.struct(*kind.fields)
    latest_fetched = entries.groupBy(key).agg(
        F.max_by(fields, F.struct(*ARRIVAL_ORDER)).alias("fetched"),
        F.count("*").alias("n_entries"),
        F.min("batch").alias("first_batch"),
    )
    latest_stored = stored.groupBy(key).agg(F.max_by(fields, "row_no").alias("stored"))
    blocked_keys = (
        blocked.filter(F.col("kind") == kind.name)
        .select("id", F.lit(True).alias("blocked"))
        .distinct()
    )
    status = (
        F.when(F.col("blocked"), "blocked")
        .when(F.isnull("stored"), "new")
        .when(F.col("stored") != F.col("fetched"), "changed")
        .otherwise("same")
    )
    joined = latest_fetched.join(latest_stored, "id", "left").join(
        blocked_keys, "id", "left"
    )
    return joined.select(
        F.lit(kind.name).alias("kind"),
        "id",
        status.alias("status"),
        "n_entries",
        "first_batch",
    )


def preview_refresh(
    pages: DataFrame, results: DataFrame, tournaments: DataFrame, blocked: DataFrame
) -> DataFrame:
    """Classify each fetched result and tournament as ``blocked``, ``new``, ``changed`` or ``same`` in a dry run."""
    tables_by_kind = {RESULTS: results, TOURNAMENTS: tournaments}
    kind_entries = zip(LISTING_KINDS, _parse_complete_listings(pages, LISTING_KINDS))
    return union_all(
        _preview_kind(kind, entries, tables_by_kind[kind], blocked)
        for kind, entries in kind_entries
    )


def result_versions(results: DataFrame, pages: DataFrame) -> DataFrame:
    """Build each result's numbered version history from its stored rows, then its fetched entries in arrival order.

    A new version starts whenever any field differs from the previous record. ``from_batch`` is null for versions
    that start with a stored row.
    """
    (entries,) = _parse_complete_listings(pages, (RESULTS,))
    # Stored rows have null arrival-order columns, so they sort first.
    order_by = [*ARRIVAL_ORDER, "row_no"]
    versioned_rows = number_runs(
        union_all([results, entries]),
        [RESULTS.key],
        order_by,
        RESULTS.fields,
        "version",
    )
    versions = materialize(
        versioned_rows.groupBy(
            *RESULTS.fields, F.col("version").cast("int").alias("version")
        ).agg(
            F.when(F.count("row_no") == 0, F.min("batch")).alias("from_batch"),
            F.count("*").alias("n_seen"),
        )
    )
    latest_versions = versions.groupBy(RESULTS.key).agg(
        F.max("version").alias("latest")
    )
    return (
        skew_join(versions, latest_versions, RESULTS.key)
        .withColumn("is_current", F.col("version") == F.col("latest"))
        .drop("latest")
    )


def late_results(results: DataFrame, pages: DataFrame) -> DataFrame:
    """Return late-arriving results and how many days behind the high-water mark they were when first seen.

    An incremental fetch starts at the high-water mark, the latest known date, so it would have missed them.
    """
    (entries,) = _parse_complete_listings(pages, (RESULTS,))
    # Collects only one row per batch, plus one with a null batch for the stored table.
    max_timestamps = (
        union_all([results, entries]).groupBy("batch").agg(F.max("timestamp")).collect()
    )
    prior_maxima = [
        F.lit(ts) if batch is None else F.when(F.col("batch") > batch, ts)
        for batch, ts in max_timestamps
    ]
    window_start = utc_date(F.array_max(F.array(*prior_maxima).cast("array<long>")))
    played_on = utc_date(F.col("timestamp"))
    return (
        keep_first(
            entries.select("matchid", "timestamp", *ARRIVAL_ORDER),
            ["matchid"],
            ARRIVAL_ORDER,
        )
        .join(results.select("matchid").distinct(), "matchid", "anti")
        .select(
            "matchid",
            "batch",
            played_on.alias("played_on"),
            window_start.alias("window_start"),
        )
        .withColumn("days_late", F.datediff("window_start", "played_on"))
        .filter(F.col("days_late") > 0)
    )
