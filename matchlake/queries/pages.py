"""Queries on fetched pages."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.extraction import listings, matches
from matchlake.plans.quarantine import QUARANTINE, quarantine_pages
from matchlake.queries.inputs import output_store, table, tables


def extract_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed result rows from the fetched result listings."""
    return listings.extract_results(table(spark, data_dir, "listing_pages"))


def extract_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed tournament rows from the fetched tournament archive."""
    return listings.extract_tournaments(table(spark, data_dir, "listing_pages"))


def extract_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the pagination metadata from each listing page."""
    return listings.extract_pagination(table(spark, data_dir, "listing_pages"))


def extract_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the series header from each match page."""
    return matches.extract_series(table(spark, data_dir, "match_pages"))


def extract_map_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the maps and their packed scores from each match page."""
    return matches.extract_map_scores(table(spark, data_dir, "match_pages"))


def extract_scoreboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the scoreboard rows from each match page."""
    return matches.extract_scoreboards(table(spark, data_dir, "match_pages"))


def extract_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each match page into match table rows."""
    return matches.extract_matches(table(spark, data_dir, "match_pages"))


def rejected_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine pages that yield no data, and return them with their rejection reasons."""
    store = output_store(spark, out_dir)
    quarantine_pages(store, *tables(spark, data_dir, "listing_pages", "match_pages"))
    return store.read(QUARANTINE).drop("html")
