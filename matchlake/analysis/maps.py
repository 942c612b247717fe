"""Map analytics: team performance, vetoes and map pool trends.

Window functions here run on pre-aggregated counts, so partition size is bounded by the map pool and the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.analysis.filters import map_rows
from matchlake.analysis.views import (
    LOST,
    PICKED,
    REMOVED,
    WON,
    attributed_veto_steps,
    explode_sides,
    veto_steps,
)
from matchlake.functions.dates import utc_date, utc_month
from matchlake.functions.scores import decode_scores
from matchlake.operators.joins import skew_join
from matchlake.operators.rows import place, stack_projections, total
from matchlake.sources.scratch import materialize


def outcome_counts(matches: DataFrame) -> DataFrame:
    """Count appearances as ``n`` per team ``id``, ``map`` and ``result``, including null results."""
    return (
        explode_sides(matches, "map")
        .groupBy("id", "map", "result")
        .agg(F.count("*").alias("n"))
    )


def map_records(matches: DataFrame) -> DataFrame:
    """Return ``played``, ``won`` and ``lost`` counts per team and map."""
    outcome_aggs = [
        F.count_if(F.col("result") == result).alias(result) for result in (WON, LOST)
    ]
    return (
        explode_sides(matches, "map")
        .groupBy("id", "map")
        .agg(F.count("*").alias("played"), *outcome_aggs)
    )


def outcome_rates(matches: DataFrame) -> DataFrame:
    """Compute each result's share of a team's appearances on a map. A result that never occurred has no row."""
    return (
        outcome_counts(matches)
        .withColumn("total", F.sum("n").over(Window.partitionBy("id", "map")))
        .withColumn("rate", F.col("n") / F.col("total"))
        .dropna(subset="result")
    )


def rank_won_maps(rates: DataFrame) -> DataFrame:
    """Add ``won_rank`` to outcome rates, ranking each team's ``won`` rows by descending win rate."""
    return rates.withColumn(
        "won_rank",
        F.when(F.col("result") == WON, place(["id", "result"], F.desc("rate"), "map")),
    )


def veto_stats(matches: DataFrame) -> DataFrame:
    """Compute the veto count and mean position per team name, map and action, ignoring unparseable positions."""
    return (
        veto_steps(matches)
        .groupBy("team", "map", "action")
        .agg(F.count("pos").alias("pos_count"), F.avg("pos").alias("pos_mean"))
    )


def ranked_vetoes(matches: DataFrame) -> DataFrame:
    """Rank each team's removed and picked maps by descending frequency: ``id, action, map, n, mean_pos, rank``."""
    return (
        attributed_veto_steps(matches)
        .filter(F.col("action").isin(REMOVED, PICKED))
        .groupBy("id", "action", "map")
        .agg(F.count("pos").alias("n"), F.avg("pos").alias("mean_pos"))
        .withColumn("rank", place(["id", "action"], F.desc("n"), "map"))
    )


def pick_outcomes(matches: DataFrame) -> DataFrame:
    """Compute each team's win rate per map, split by who picked it: ``own``, ``opponent`` or ``none``."""
    picks = materialize(
        attributed_veto_steps(matches)
        .filter(F.col("action") == PICKED)
        .select("mid", "map", "id")
        .distinct()
    )
    own_picks = picks.withColumn("own", F.lit("own"))
    picked_maps = (
        picks.select("mid", "map").distinct().withColumn("other", F.lit("opponent"))
    )
    played = skew_join(
        explode_sides(map_rows(matches), "mid", "map"),
        own_picks,
        ["mid", "map", "id"],
        "left",
    )
    played = skew_join(played, picked_maps, ["mid", "map"], "left")
    win_count = F.count_if(F.col("result") == WON)
    return played.groupBy(
        "id", "map", F.coalesce("own", "other", F.lit("none")).alias("picked_by")
    ).agg(
        F.count("*").alias("played"),
        win_count.alias("won"),
        (win_count / F.count("*")).alias("rate"),
    )


def _decoded_maps(matches: DataFrame) -> DataFrame:
    """Return the map rows with ``t1`` and ``t2`` decoded into structs."""
    return map_rows(matches).withColumns(
        {column: F.struct(*decode_scores(F.col(column))) for column in ("t1", "t2")}
    )


def team_role_strengths(matches: DataFrame) -> DataFrame:
    """Compute ``ct`` and ``t`` round win rates and the overtime record per team and map.

    Rounds a team loses in one role are the rounds its opponent wins in the other.
    """
    projections = [
        {
            "id": F.col(f"id{side}"),
            "own": F.col(f"t{side}"),
            "other": F.col(f"t{other}"),
        }
        for side, other in ((1, 2), (2, 1))
    ]

    def round_win_rate(role: str, opponent_role: str) -> Column:
        rounds_won = F.col(f"own.{role}").cast("long")
        rounds = rounds_won + F.col(f"other.{opponent_role}")
        return F.try_divide(
            F.sum(F.when(F.isnotnull(rounds), rounds_won)), F.sum(rounds)
        ).alias(f"{role}_share")

    has_overtime = F.isnotnull(F.coalesce("own.ot", "other.ot"))
    return (
        _decoded_maps(matches)
        .select("map", stack_projections(*projections))
        .groupBy("id", "map")
        .agg(
            F.count("*").alias("played"),
            round_win_rate("ct", opponent_role="t"),
            round_win_rate("t", opponent_role="ct"),
            F.count_if(has_overtime).alias("overtimes"),
            F.count_if(has_overtime & (F.col("own.result") == WON)).alias(
                "overtime_wins"
            ),
        )
    )


def map_side_balance(matches: DataFrame) -> DataFrame:
    """Compute the ``ct`` side advantage and overtime count per map and quarter."""
    decoded = _decoded_maps(matches).withColumn(
        "quarter", F.trunc(utc_date(F.col("time")), "quarter")
    )
    team1, team2 = F.col("t1"), F.col("t2")

    def combined_rounds(role: str) -> Column:
        return team1[role].cast("long") + team2[role]

    has_all_scores = F.isnotnull(combined_rounds("ct") + combined_rounds("t"))
    ct_rounds, t_rounds = (
        total(F.when(has_all_scores, combined_rounds(role))) for role in ("ct", "t")
    )
    ct_starts = [F.count_if(side["start"] == "ct") for side in (team1, team2)]
    ct_start_wins = [
        F.count_if((side["start"] == "ct") & (side["result"] == WON))
        for side in (team1, team2)
    ]
    return decoded.groupBy("map", "quarter").agg(
        F.count("*").alias("played"),
        F.count(F.coalesce(team1["ot"], team2["ot"])).alias("overtimes"),
        ct_rounds.alias("ct_rounds"),
        t_rounds.alias("t_rounds"),
        F.try_divide(ct_rounds, ct_rounds + t_rounds).alias("ct_share"),
        sum(ct_starts).alias("ct_starts"),
        sum(ct_start_wins).alias("ct_start_wins"),
    )


def map_pool_trends(matches: DataFrame) -> DataFrame:
    """Count plays, picks and removals per month and map, with the map's play share in that and the previous month."""
    played = map_rows(matches).select("time", "map", F.lit("played").alias("action"))
    vetoed = (
        veto_steps(matches, "time")
        .filter(F.col("action").isin(PICKED, REMOVED))
        .select(played.columns)
    )
    map_window = Window.partitionBy("map").orderBy("month")
    is_consecutive_month = F.lag("month").over(map_window) == F.add_months("month", -1)
    return (
        played.unionByName(vetoed)
        .groupBy(utc_month(F.col("time")).alias("month"), "map")
        .agg(
            *(
                F.count_if(F.col("action") == action).alias(action)
                for action in ("played", PICKED, REMOVED)
            )
        )
        .withColumn(
            "share",
            F.try_divide("played", F.sum("played").over(Window.partitionBy("month"))),
        )
        .withColumn(
            "prev_share", F.when(is_consecutive_month, F.lag("share").over(map_window))
        )
    )
