"""Player analytics: statistics, form and career history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.analysis.filters import (
    TeamIds,
    filter_matches_by_teams,
    map_rows,
    filter_rows_by_teams,
    series_rows,
    with_online_flag,
)
from matchlake.analysis.teams import squad_members
from matchlake.analysis.views import METRICS, scoreboard_lines
from matchlake.functions.dates import utc_date
from matchlake.operators.describe import describe
from matchlake.operators.sequences import add_trailing_aggregates, number_runs


def player_directory(matches: DataFrame) -> DataFrame:
    """Return each player's latest non-null ``name``, ``nick`` and team, and first and last series scoreboard times."""
    lines = scoreboard_lines(
        series_rows(matches), ["name", "nick", "tid"], "time", required=["pid"]
    )
    time = F.timestamp_seconds("time")
    history = lines.groupBy("pid", "name", "nick", "tid").agg(
        F.min(time).alias("first"), F.max(time).alias("last")
    )
    latest = [
        F.max(F.when(F.isnotnull(field), F.struct("last", field)))[field].alias(field)
        for field in ("name", "nick", "tid")
    ]
    return history.groupBy("pid").agg(
        *latest, F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    )


def player_summary(matches: DataFrame) -> DataFrame:
    """Compute statistics for each metric per ``tid, map, nick``. Teammates who share a nick count as one player."""
    return describe(
        scoreboard_lines(matches, ["tid", "nick", *METRICS], "map"),
        ["tid", "map", "nick"],
        METRICS,
    )


def team_map_summary(matches: DataFrame, teams: TeamIds | None = None) -> DataFrame:
    """Compute squad-wide statistics for each metric per team ``id`` and ``map``, optionally filtered to ``teams``."""
    played = map_rows(
        matches if teams is None else filter_matches_by_teams(matches, teams)
    )
    lines = scoreboard_lines(played, ["tid", *METRICS], "map", "id1", "id2")
    team_lines = lines.withColumn("id", F.explode(F.array("id1", "id2"))).filter(
        F.col("tid") == F.col("id")
    )
    return describe(
        team_lines if teams is None else filter_rows_by_teams(team_lines, "id", teams),
        ["id", "map"],
        METRICS,
    )


def rated_lines(matches: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``pid``, ``rating`` and ``extra_cols`` for map scoreboard lines with both a player id and a rating."""
    return scoreboard_lines(
        map_rows(matches), [], *extra_cols, required=["pid", "rating"]
    )


def player_form(matches: DataFrame, window_days: int = 90) -> DataFrame:
    """Compute each player's mean rating per day played and the rolling mean over the ``window_days`` ending that day.

    Lines are pre-aggregated per day, so a player's window has at most one row per day regardless of match volume.
    """
    daily = (
        rated_lines(matches, "time")
        .groupBy("pid", utc_date(F.col("time")).alias("day"))
        .agg(F.count("*").alias("maps"), F.sum("rating").alias("points"))
    )
    rolling_window = (
        Window.partitionBy("pid")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - window_days, 0)
    )
    map_count = F.sum("maps").over(rolling_window)
    return daily.select(
        "pid",
        "day",
        "maps",
        (F.col("points") / F.col("maps")).alias("day_rating"),
        map_count.alias(f"maps_{window_days}"),
        (F.sum("points").over(rolling_window) / map_count).alias(
            f"rating_{window_days}"
        ),
    )


def player_stints(matches: DataFrame) -> DataFrame:
    """Split each player's career into numbered single-team stints. Returning to a team starts a new stint."""
    appearances = squad_members(matches, "mid", "time").distinct()
    stints = (
        number_runs(appearances, ["pid"], ["time", "mid", "tid"], ["tid"], "stint")
        .groupBy("pid", F.col("stint").cast("int").alias("stint"), "tid")
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count("*").alias("appearances"),
        )
    )
    return add_trailing_aggregates(
        stints, ["pid"], "stint", {"prev_tid": (F.max("tid"), 1)}
    )


def player_online_split(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Compute each player's map count, mean rating and mean damage, split by online and offline matches."""
    flagged = with_online_flag(map_rows(matches), tournaments)
    lines = scoreboard_lines(flagged, ["rating", "adr"], "online", required=["pid"])
    segments = {"online": F.col("online"), "offline": ~F.col("online")}
    map_counts = [
        F.count_if(condition).alias(f"{segment}_maps")
        for segment, condition in segments.items()
    ]
    means = [
        F.avg(F.when(condition, F.col(metric))).alias(f"{segment}_{metric}")
        for metric in ("rating", "adr")
        for segment, condition in segments.items()
    ]
    return lines.groupBy("pid").agg(*map_counts, *means)
