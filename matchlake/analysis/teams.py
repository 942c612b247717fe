"""Team analysis: directory, win/loss records, recent form and lineups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.analysis.filters import series_rows
from matchlake.analysis.views import (
    distinct_matches,
    scoreboard_lines,
    matches_per_team,
)
from matchlake.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR, floor_div
from matchlake.operators.joins import skew_join
from matchlake.operators.rows import stack_projections
from matchlake.operators.sequences import (
    add_trailing_aggregates,
    number_runs,
    running_totals,
)
from matchlake.sources.scratch import materialize


def team_appearances(results: DataFrame) -> DataFrame:
    """Unpivot each result into one row per team: ``id, name, side, row_no, matchid, timestamp``."""
    sides = stack_projections(
        *(
            {
                "id": F.col(f"id{side}"),
                "name": F.col(f"name{side}"),
                "side": F.lit(side),
            }
            for side in (1, 2)
        )
    )
    return results.select(sides, "row_no", "matchid", "timestamp")


def _first_last_seen_aggs() -> list[Column]:
    return [
        F.timestamp_seconds(F.min("timestamp")).alias("first_seen"),
        F.timestamp_seconds(F.max("timestamp")).alias("last_seen"),
    ]


def _time_span_aggs() -> list[Column]:
    return [F.min("time").alias("first_time"), F.max("time").alias("last_time")]


def team_directory(results: DataFrame) -> DataFrame:
    """Return ``id, name, first_seen, last_seen`` for each team.

    The name comes from the team's first stored row on side 1, falling back to side 2. It is not necessarily
    the team's oldest or newest name.
    """
    per_name = (
        team_appearances(results)
        .groupBy("id", "name", "side")
        .agg(F.min("row_no").alias("row_no"), *_first_last_seen_aggs())
    )
    return per_name.groupBy("id").agg(
        F.min_by("name", F.struct("side", "row_no")).alias("name"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def search_teams(directory: DataFrame, pattern: str) -> DataFrame:
    """Filter teams by name using an unanchored Java regex with Unicode-aware, case-insensitive matching."""
    return directory.filter(F.col("name").rlike(f"(?idU){pattern}"))


def with_team_names(
    df: DataFrame,
    directory: DataFrame,
    id_column: str = "id",
    name_column: str = "name",
) -> DataFrame:
    """Add the team name for ``id_column`` as ``name_column``, which is null for unknown teams."""
    names = directory.select(
        F.col("id").alias(id_column), F.col("name").alias(name_column)
    )
    return df.join(names, id_column, "left").select(*df.columns, name_column)


def team_name_history(results: DataFrame) -> DataFrame:
    """Return each team's names with match count, date range, latest-name flag and number of teams that used each."""
    per_name = team_appearances(results).groupBy("id", "name")
    name_usage = materialize(
        per_name.agg(
            F.count_distinct("matchid").alias("n_matches"), *_first_last_seen_aggs()
        )
    )
    latest_names = name_usage.groupBy("id").agg(
        F.min_by("name", F.struct(-F.unix_seconds("last_seen"), "name")).alias("latest")
    )
    team_counts = name_usage.groupBy("name").agg(F.count("*").alias("n_teams"))
    return skew_join(
        skew_join(name_usage, latest_names, "id"), team_counts, "name"
    ).select(
        *name_usage.columns,
        (F.col("name") == F.col("latest")).alias("is_latest"),
        "n_teams",
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Return the record of every pair of teams that have played each other, with the lower id as ``team_a``."""
    team_a = F.least("id1", "id2")
    team_b = F.greatest("id1", "id2")
    winner = F.col("winner")
    return (
        distinct_matches(matches)
        .groupBy(team_a.alias("team_a"), team_b.alias("team_b"))
        .agg(
            F.count("*").alias("played"),
            F.count_if(winner == team_a).alias("a_won"),
            F.count_if(winner == team_b).alias("b_won"),
            F.count_if(F.isnull(winner)).alias("undecided"),
            *_time_span_aggs(),
            F.max_by(winner, F.struct("time", "mid")).alias("last_winner"),
        )
    )


def team_form(
    matches: DataFrame, last_n: int = 10, lookback_days: int = 90
) -> DataFrame:
    """Compute each team's form before each match, over the preceding ``last_n`` matches and ``lookback_days`` days.

    A time window's record is the difference between two running totals. Each match is therefore expanded into
    three rows: the match itself, and two markers that capture the totals at the start and end of its window.
    """
    start_marker, end_marker, match_marker = 0, 1, 2
    time, marker = F.col("time"), F.col("marker")
    marker_times = {
        start_marker: time - lookback_days * SECONDS_PER_DAY,
        end_marker: time,
        match_marker: time,
    }
    marker_rows = matches_per_team(matches).select(
        "id",
        "mid",
        "time",
        "won",
        stack_projections(
            *(
                {"at": marker_time, "marker": F.lit(kind)}
                for kind, marker_time in marker_times.items()
            )
        ),
    )
    increments = {
        "played": (marker == match_marker).cast("int"),
        "wins": ((marker == match_marker) & F.col("won")).cast("int"),
    }
    sign = F.when(marker == start_marker, -1).when(marker == end_marker, 1)
    window_totals = (
        running_totals(marker_rows, ["id"], ["at", "marker", "mid"], increments)
        .groupBy("id", "mid", "time", "won")
        .agg(
            F.max("played").alias("position"),
            F.sum(sign * F.col("played")).alias(f"days{lookback_days}_played"),
            F.sum(sign * F.col("wins")).alias(f"days{lookback_days}_won"),
        )
    )
    trailing_aggs = {
        f"last{last_n}_played": (F.count("*"), last_n),
        f"last{last_n}_won": (F.count_if("won"), last_n),
    }
    return add_trailing_aggregates(
        window_totals,
        ["id"],
        "position",
        {**trailing_aggs, "previous": (F.max(time), 1)},
    ).select(
        "id",
        "mid",
        "time",
        "won",
        *trailing_aggs,
        f"days{lookback_days}_played",
        f"days{lookback_days}_won",
        (time - F.col("previous")).alias("rest_seconds"),
    )


def team_streaks(matches: DataFrame) -> DataFrame:
    """Return each team's longest win streak (the earliest on ties) and the length of its current win streak."""
    sort_key = F.struct("time", "mid")
    win_count = F.count_if("won")
    outcomes = matches_per_team(matches).select("id", "time", "mid", "won")
    streaks = (
        number_runs(outcomes, ["id"], ["time", "mid"], ["won"], "run")
        .groupBy("id", "run")
        .agg(
            F.count("*").alias("played"),
            win_count.alias("wins"),
            F.when(win_count > 0, F.min_by("mid", sort_key)).alias("from_mid"),
            F.when(win_count > 0, F.max_by("mid", sort_key)).alias("to_mid"),
        )
    )
    streak_rank_key = F.struct("wins", -F.col("run"))
    return streaks.groupBy("id").agg(
        F.sum("played").alias("played"),
        F.max("wins").alias("longest"),
        F.max_by("from_mid", streak_rank_key).alias("from_mid"),
        F.max_by("to_mid", streak_rank_key).alias("to_mid"),
        F.max_by("wins", "run").alias("ongoing"),
    )


def team_sessions(appearances: DataFrame, gap_hours: int = 72) -> DataFrame:
    """Sessionize each team's appearances, starting a new session after a gap longer than ``gap_hours``.

    Timestamps are grouped into buckets as wide as the gap. A session boundary cannot fall inside a bucket, so the
    window only needs each bucket's first and last timestamps, and its size is bounded by the date range.
    """
    gap_seconds = gap_hours * SECONDS_PER_HOUR
    bucketed = appearances.withColumn(
        "slot", floor_div(F.col("timestamp"), gap_seconds)
    )
    bucket_bounds = bucketed.groupBy("id", "slot").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    team_window = Window.partitionBy("id").orderBy("slot")
    flagged_buckets = bucket_bounds.withColumn(
        "after_break", F.col("first") - F.lag("last").over(team_window) > gap_seconds
    )
    sessions = flagged_buckets.select(
        "id", "slot", F.count_if("after_break").over(team_window).alias("session")
    )
    return (
        skew_join(bucketed, sessions, ["id", "slot"])
        .groupBy("id", "session")
        .agg(*_first_last_seen_aggs(), F.count_distinct("matchid"))
        .drop("session")
        .toDF("id", "first_match", "last_match", "n_matches")
    )


def squad_members(matches: DataFrame, *keep: str | Column) -> DataFrame:
    """Return the ``keep`` columns, ``pid`` and ``tid`` for each series scoreboard line where both ids are non-null."""
    return scoreboard_lines(series_rows(matches), [], *keep, required=["pid", "tid"])


def lineup_records(matches: DataFrame) -> DataFrame:
    """Return the record of every lineup each team has fielded. ``lineup`` holds the sorted player ids."""
    lineups = (
        squad_members(matches, "mid")
        .groupBy("mid", F.col("tid").alias("id"))
        .agg(F.collect_set("pid").alias("pids"))
    )
    return (
        matches_per_team(matches)
        .join(lineups, ["mid", "id"])
        .groupBy("id", F.array_join(F.sort_array("pids"), ",").alias("lineup"))
        .agg(
            F.max(F.array_size("pids")).alias("n_players"),
            F.count("*").alias("played"),
            F.count_if("won").alias("won"),
            *_time_span_aggs(),
        )
    )
