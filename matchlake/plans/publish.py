"""Publish tables for analysts: flattened match data partitioned by month, and the scouting report."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.analysis.filters import TeamIds
from matchlake.analysis.scouting import map_report
from matchlake.analysis.views import player_stats, team_results, veto_steps
from matchlake.functions.dates import midnight_epoch_seconds, utc_month
from matchlake.operators.rows import union_all
from matchlake.plans.steps import concurrently
from matchlake.sources.store import Store
from matchlake.sources.tables import write_table

# Table name -> (flattening function, column that is null when a row could not be parsed).
FLAT_TABLES = {
    "team_results": (team_results, "score"),
    "player_stats": (player_stats, "rating"),
    "veto_steps": (veto_steps, "pos"),
}


def publish_flat_tables(
    store: Store, matches: DataFrame, month: date | None = None
) -> None:
    """Write the flat tables, partitioned by month, in a single commit.

    If ``month`` is given, overwrite only the partition containing that date.
    """
    months = None
    if month is not None:
        month_start = month.replace(day=1)
        next_month_start = (month_start + timedelta(days=31)).replace(day=1)
        matches, months = matches.filter(
            F.col("time").between(
                midnight_epoch_seconds(month_start),
                midnight_epoch_seconds(next_month_start) - 1,
            )
        ), [month_start]
    # Rebalance and sort before flattening: the compact match rows are cheaper to shuffle than the exploded rows.
    by_month = (
        matches.withColumn("month", utc_month(F.col("time")))
        .hint("rebalance", "month")
        .sortWithinPartitions("month")
    )
    writes = [
        partial(store.replace_slices, name, flatten(by_month, "month"), "month", months)
        for name, (flatten, _) in FLAT_TABLES.items()
    ]
    with store.transaction():
        concurrently(store.spark, writes)


def published_months(store: Store) -> DataFrame:
    """Count the rows, distinct matches and unparseable rows per flat table and month."""
    rows = union_all(
        store.read(name).select(
            F.lit(name).alias("table_name"),
            "month",
            "mid",
            F.isnull(check_col).alias("unread"),
        )
        for name, (_, check_col) in FLAT_TABLES.items()
    )
    return rows.groupBy("table_name", "month").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("mid").alias("n_matches"),
        F.count_if("unread").alias("n_unread"),
    )


def publish_scouting_report(
    spark: SparkSession,
    store_folder: str,
    teams: TeamIds,
    after: date,
    report_folder: str,
) -> DataFrame:
    """Build the teams' scouting report from a store, write it to the ``scouting_report`` table and return it."""
    store = Store(spark, store_folder)
    report = map_report(
        store.read("match_details"),
        store.read("tournaments"),
        store.read("match_results"),
        teams,
        after,
    )
    return write_table(report, report_folder, "scouting_report")
