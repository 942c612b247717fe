"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of data volume."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.analysis.filters import map_rows
from matchlake.analysis.teams import squad_members
from matchlake.analysis.views import METRICS, scoreboard_lines
from matchlake.functions.dates import utc_month
from matchlake.operators.rows import stack_projections

_BENCHMARK_QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}
# 2^14 registers: at most 16 KB per sketch, for a standard error below 1%.
_REGISTER_BITS = 14


def map_benchmarks(matches: DataFrame, rank_error: float = 0.0004) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each metric per map.

    Each estimate is an observed value whose rank is within ``rank_error * n`` of the exact rank.
    """
    probabilities = list(_BENCHMARK_QUANTILES.values())
    accuracy = math.ceil(1 / rank_error)
    metric_aggs = [
        F.struct(
            F.count(metric).alias("n"),
            F.percentile_approx(
                F.col(metric).cast("double"), probabilities, accuracy
            ).alias("at"),
        ).alias(metric)
        for metric in METRICS
    ]
    return (
        scoreboard_lines(matches, METRICS, "map")
        .groupBy("map")
        .agg(*metric_aggs)
        .select(
            "map",
            stack_projections(
                *({"metric": F.lit(metric), "of": F.col(metric)} for metric in METRICS)
            ),
        )
        .select(
            "map",
            "metric",
            "of.n",
            *(
                F.get("of.at", index).alias(name)
                for index, name in enumerate(_BENCHMARK_QUANTILES)
            )
        )
        .filter(F.col("n") > 0)
    )


def monthly_activity(matches: DataFrame) -> DataFrame:
    """Aggregate series scoreboard lines by ``month`` into a count and HyperLogLog sketches of players and teams."""
    return (
        squad_members(matches, utc_month(F.col("time")).alias("month"))
        .groupBy("month")
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_agg(F.xxhash64("pid"), _REGISTER_BITS).alias("players"),
            F.hll_sketch_agg(F.xxhash64("tid"), _REGISTER_BITS).alias("teams"),
        )
    )


def active_players(activity: DataFrame) -> DataFrame:
    """Merge the monthly sketches to estimate distinct players and teams per month, per year and overall (``all``)."""
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("players", "teams")
    ]
    return (
        activity.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(F.sum("n_lines").alias("n_lines"), *estimates)
    )


def busiest_players(matches: DataFrame, share: float = 0.002) -> DataFrame:
    """Find the most frequent players (heavy hitters) on map scoreboards in a single pass.

    The result includes every player with more than ``share`` of all lines and none with less than half that.
    A frequent-items sketch has an error below ``3.5 / max_items_tracked`` of the total, which leaves a safe margin
    on both sides of the ``0.75 * share`` threshold.
    """
    k = math.ceil(2 / share)
    max_items_tracked = math.ceil(20 / share)
    top_k = F.call_function(
        "approx_top_k", F.col("pid"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        scoreboard_lines(map_rows(matches), [], required=["pid"])
        .agg(top_k.alias("top"), F.count("*").alias("total"))
        .select(F.inline("top").alias("pid", "maps"), "total")
        .filter(F.col("maps") >= 0.75 * share * F.col("total"))
    )
