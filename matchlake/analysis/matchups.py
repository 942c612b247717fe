"""Batch scouting report sections for a table of requests, each specifying two teams and a start date.

The most active teams are also the most requested, so joining requests directly to matches would cause a
many-to-many fan-out on hot keys. Instead, matches are pre-aggregated per day, each distinct query is computed
once from those aggregates, and only the results are joined back to the requests.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.analysis.filters import exclude_online, map_rows
from matchlake.analysis.views import (
    METRICS,
    PICKED,
    REMOVED,
    WON,
    attributed_veto_steps,
    scoreboard_lines,
    explode_sides,
    matches_per_team,
)
from matchlake.functions.dates import last_date_before
from matchlake.operators.joins import skew_join, tiled_join, semi_join
from matchlake.operators.rows import place, total
from matchlake.operators.sequences import totals_since
from matchlake.sources.scratch import materialize


def _requested_teams(matchups: DataFrame) -> DataFrame:
    """Explode each request into one row per distinct team ``id``."""
    return matchups.withColumn(
        "id", F.explode(F.array_distinct(F.array("team_a", "team_b")))
    )


def _with_after_date(df: DataFrame) -> DataFrame:
    """Add ``after_date``: the latest start date for which a row is still included."""
    return df.withColumn("after_date", last_date_before(F.col("time")))


def _cumulative_totals(
    daily: DataFrame,
    requests: DataFrame,
    dimensions: list[str],
    join_fn: Callable = skew_join,
) -> DataFrame:
    """Sum each team's daily aggregates since each of its requested start dates, grouped by ``dimensions``.

    A team's dates are crossed with its dimension values. The default ``join_fn`` suffices if the map pool bounds those.
    """
    daily = materialize(semi_join(daily, requests, "id"))
    queries = join_fn(
        requests.select("id", "after_date").distinct(),
        daily.select("id", *dimensions).distinct(),
        ["id"],
    )
    return totals_since(daily, queries, ["id", *dimensions], "after_date")


def matchup_map_reports(
    matchups: DataFrame, matches: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Compute both teams' offline plays, wins and win rates since the start date, per request and map."""
    requests = _requested_teams(matchups)
    daily = (
        _with_after_date(
            explode_sides(exclude_online(matches, tournaments), "map", "time")
        )
        .groupBy("id", "map", "after_date")
        .agg(
            F.count("*").alias("played"),
            F.count_if(F.col("result") == WON).alias("won"),
        )
    )
    totals = _cumulative_totals(daily, requests, ["map"]).filter(F.col("played") > 0)
    aggs = []
    for side in ("a", "b"):
        played, won = (
            total(F.when(F.col("id") == F.col(f"team_{side}"), F.col(name)))
            for name in ("played", "won")
        )
        aggs += [
            played.alias(f"{side}_played"),
            won.alias(f"{side}_won"),
            F.try_divide(won, played).alias(f"{side}_rate"),
        ]
    return (
        skew_join(requests, totals, ["id", "after_date"])
        .groupBy("request_id", "map")
        .agg(*aggs)
    )


def matchup_veto_reports(
    matchups: DataFrame, matches: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Rank the maps removed and picked offline since the start date by descending frequency, per request and team."""
    requests = _requested_teams(matchups)
    daily = (
        _with_after_date(
            attributed_veto_steps(exclude_online(matches, tournaments), "time")
        )
        .filter(F.col("action").isin(REMOVED, PICKED))
        .groupBy("id", "action", "map", "after_date")
        .agg(
            F.count("*").alias("steps"),
            F.count("pos").alias("n"),
            F.sum("pos").alias("positions"),
        )
    )
    totals = (
        _cumulative_totals(daily, requests, ["action", "map"])
        .filter(F.col("steps") > 0)
        .withColumn("rank", place(["id", "after_date", "action"], F.desc("n"), "map"))
    )
    return skew_join(requests, totals, ["id", "after_date"]).select(
        "request_id",
        "id",
        "action",
        "map",
        "n",
        F.try_divide("positions", "n").alias("mean_pos"),
        "rank",
    )


def matchup_player_reports(
    matchups: DataFrame, matches: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Compute offline ``maps`` played and metric means since the start date, per request, team, map and player."""
    requests = _requested_teams(matchups)
    offline_maps = map_rows(exclude_online(matches, tournaments))
    sums = [F.sum(metric).alias(metric) for metric in METRICS]
    counts = [F.count(metric).alias(f"n_{metric}") for metric in METRICS]
    daily = (
        _with_after_date(
            scoreboard_lines(
                offline_maps, METRICS, "map", "time", required=["tid", "pid"]
            )
        )
        .groupBy(F.col("tid").alias("id"), "map", "pid", "after_date")
        .agg(F.count("*").alias("maps"), *sums, *counts)
    )
    totals = _cumulative_totals(daily, requests, ["map", "pid"], tiled_join).filter(
        F.col("maps") > 0
    )
    means = [
        F.try_divide(metric, f"n_{metric}").alias(f"mean_{metric}")
        for metric in METRICS
    ]
    return skew_join(requests, totals, ["id", "after_date"]).select(
        "request_id", "id", "map", "pid", "maps", *means
    )


def _orient_by_degree(matchups: DataFrame, head_to_head: DataFrame) -> DataFrame:
    """Label each request's teams by degree (opponent count): ``light`` for the lower, ``heavy`` for the higher."""
    degrees = head_to_head.groupBy("id").count()
    for side in ("a", "b"):
        matchups = skew_join(
            matchups,
            degrees.toDF(f"team_{side}", f"degree_{side}"),
            f"team_{side}",
            "left",
        )
    teams = [
        F.struct(
            F.col(f"degree_{side}").alias("degree"), F.col(f"team_{side}").alias("id")
        )
        for side in ("a", "b")
    ]
    return matchups.withColumns(
        {"light": F.least(*teams)["id"], "heavy": F.greatest(*teams)["id"]}
    )


def _common_opponent_stats(pairs: DataFrame, head_to_head: DataFrame) -> DataFrame:
    """Return each pair's daily stats against common opponents, keyed by the latest start date that includes them.

    Opponents are enumerated for the lower-degree team and looked up for the other. An opponent is common only for
    start dates up to the earlier of the two teams' last matches against it, so ``after_date`` is capped there.
    """
    light_opponents = skew_join(
        pairs, head_to_head.toDF("light", "opponent", "light_days"), "light"
    )
    common = skew_join(
        light_opponents,
        head_to_head.toDF("heavy", "opponent", "heavy_days"),
        ["heavy", "opponent"],
    )
    cutoff_date = F.least(
        F.array_max("light_days.after_date"), F.array_max("heavy_days.after_date")
    )
    daily = common.select(
        "light",
        "heavy",
        cutoff_date.alias("until"),
        F.array_size("light_days").alias("n_light"),
        F.posexplode(F.concat("light_days", "heavy_days")).alias("index", "day"),
    )
    is_light = F.col("index") < F.col("n_light")
    return daily.select(
        "light",
        "heavy",
        F.least("day.after_date", "until").alias("after_date"),
        # Count the opponent once, on the ``light`` team's last day, which is always capped to exactly ``until``.
        (F.col("index") == F.col("n_light") - 1).cast("int").alias("opponents"),
        *(
            F.when(condition, F.col(f"day.{metric}")).alias(f"{team}_{metric}")
            for team, condition in (("light", is_light), ("heavy", ~is_light))
            for metric in ("played", "won")
        ),
    )


def common_opponents(matchups: DataFrame, matches: DataFrame) -> DataFrame:
    """For each request, compute the two teams' records against opponents both have played since the start date."""
    head_to_head = materialize(
        _with_after_date(
            semi_join(matches_per_team(matches), _requested_teams(matchups), "id")
        )
        .groupBy("id", "opponent", "after_date")
        .agg(F.count("*").alias("played"), F.count_if("won").alias("won"))
        .groupBy("id", "opponent")
        .agg(
            F.sort_array(F.collect_list(F.struct("after_date", "played", "won"))).alias(
                "days"
            )
        )
    )
    requests = materialize(_orient_by_degree(matchups, head_to_head))
    opponent_stats = _common_opponent_stats(
        requests.select("light", "heavy").distinct(), head_to_head
    )
    totals = totals_since(opponent_stats, requests, ["light", "heavy"], "after_date")
    metric_cols = [
        F.when(F.col(f"team_{side}") == F.col("light"), F.col(f"light_{metric}"))
        .otherwise(F.col(f"heavy_{metric}"))
        .alias(f"{side}_{metric}")
        for side in ("a", "b")
        for metric in ("played", "won")
    ]
    return skew_join(requests, totals, ["light", "heavy", "after_date"]).select(
        "request_id", "opponents", *metric_cols
    )
