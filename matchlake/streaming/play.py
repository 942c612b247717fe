"""Team and player statistics, updated incrementally from streams of results and match rows."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchlake.analysis.filters import exclude_online
from matchlake.analysis.maps import map_records
from matchlake.analysis.players import rated_lines
from matchlake.analysis.teams import team_appearances, team_sessions
from matchlake.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR, floor_div
from matchlake.operators.joins import skew_join
from matchlake.sources.scratch import materialize, create_small_table
from matchlake.sources.store import Store
from matchlake.streaming.sinks import (
    HistoryTable,
    UpsertTable,
    RunningTotalsTable,
    start_query,
)

PERIOD_SECONDS = 28 * SECONDS_PER_DAY

_RATED_LINE_HISTORY = HistoryTable("rated_lines")
_PLAYER_WINDOWS = RunningTotalsTable("player_windows", keys=["pid", "window_start"])
_OFFLINE_RECORDS = RunningTotalsTable("offline_records", keys=["id", "map"])
_SESSIONS = UpsertTable("team_sessions", keys=["id"])
_SESSIONS_SCHEMA = "id string, sessions array<struct<first_match: timestamp, last_match: timestamp, n_matches: long>>"
_APPEARANCE_HISTORY = HistoryTable("team_appearances")


def _period_index(seconds: Column) -> Column:
    return floor_div(seconds, PERIOD_SECONDS)


def start_offline_records(
    matches: DataFrame, tournaments: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain win/loss records per team and map, excluding online tournaments. See ``read_offline_records``.

    Each micro-batch is aggregated as a batch query and added to the running totals. Upstream of a streaming
    aggregation, the tournament join would run without adaptive execution and skew a large tournament onto one task.
    """

    def process_batch(delivery: DataFrame) -> None:
        _OFFLINE_RECORDS.merge(
            store, map_records(exclude_online(delivery, tournaments))
        )

    outcomes = matches.select("eventid", "map", "id1", "t1", "id2", "t2")
    return start_query(outcomes, store, _OFFLINE_RECORDS.name, process_batch, every)


def read_offline_records(store: Store) -> DataFrame:
    """Return ``id, map, played, won, lost, win_rate`` as of the latest micro-batch."""
    return _OFFLINE_RECORDS.read(store).withColumn(
        "win_rate", F.col("won") / F.col("played")
    )


def start_player_windows(
    matches: DataFrame,
    store: Store,
    length: str = "28 days",
    step: str = "7 days",
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each player's map count and mean rating over sliding windows. See ``read_player_windows``.

    Repeated stat lines, such as those from a match that is stored twice, are deduplicated.
    """

    def process_batch(delivery: DataFrame) -> None:
        new_lines, _ = _RATED_LINE_HISTORY.add(store, delivery)
        windows = new_lines.groupBy(
            "pid", F.window(F.timestamp_seconds("time"), length, step)
        )
        totals = windows.agg(
            F.count("*").alias("maps"), F.sum("rating").alias("points")
        )
        _PLAYER_WINDOWS.merge(
            store,
            totals.withColumn("window_start", F.col("window.start")).drop("window"),
        )

    stat_lines = rated_lines(matches, "mid", "map", "sid", "time").withColumn(
        "period", _period_index(F.col("time"))
    )
    return start_query(stat_lines, store, _PLAYER_WINDOWS.name, process_batch, every)


def read_player_windows(store: Store) -> DataFrame:
    """Return ``pid, window_start, maps, mean_rating`` as of the latest micro-batch."""
    return (
        _PLAYER_WINDOWS.read(store)
        .withColumn("mean_rating", F.col("points") / F.col("maps"))
        .drop("points")
    )


def _update_sessions(store: Store, delivery: DataFrame, gap_hours: int) -> None:
    """Recompute the sessions within ``gap_hours`` of a new appearance, leaving each team's other sessions unchanged.

    Each team has one array of sessions and one of time ranges with new appearances. The session gap bounds how many
    elements either array can have per year.
    """
    gap = gap_hours * SECONDS_PER_HOUR
    event_time = F.col("timestamp")
    new_appearances, _ = _APPEARANCE_HISTORY.add(store, delivery)
    stored = (
        _SESSIONS.read(store)
        if store.has(_SESSIONS.name)
        else create_small_table(store.spark, [], _SESSIONS_SCHEMA)
    )
    affected_range = F.struct(
        (F.min(event_time) - gap).alias("start"), (F.max(event_time) + gap).alias("end")
    )
    time_buckets = new_appearances.groupBy("id", floor_div(event_time, gap)).agg(
        affected_range.alias("reach")
    )
    teams = (
        time_buckets.groupBy("id")
        .agg(F.collect_list("reach").alias("reaches"))
        .join(stored, "id", "left")
    )

    def get_bounds(session: Column) -> list[Column]:
        return [
            F.unix_seconds(session[field]) for field in ("first_match", "last_match")
        ]

    def is_affected(session: Column) -> Column:
        start, end = get_bounds(session)
        return F.exists(
            "reaches",
            lambda time_range: (time_range["start"] <= end)
            & (time_range["end"] >= start),
        )

    teams = materialize(
        teams.select(
            "id", "sessions", F.filter("sessions", is_affected).alias("reopened")
        )
    )
    start, end = get_bounds(F.col("session"))
    reopened = teams.select("id", F.explode("reopened").alias("session"))
    reopened = reopened.withColumn(
        "period", F.explode(F.sequence(_period_index(start), _period_index(end)))
    )
    history = _APPEARANCE_HISTORY.read(
        store, reopened.select(F.collect_set("period")).first()[0]
    )
    appearances = (
        skew_join(history, reopened, ["id", "period"])
        .filter(event_time.between(start, end))
        .drop("session")
    )
    unchanged_sessions = teams.select(
        "id", F.inline(F.array_except("sessions", "reopened"))
    )
    sessions = team_sessions(
        appearances.unionByName(new_appearances), gap_hours
    ).unionByName(unchanged_sessions)
    session_array = F.collect_list(
        F.struct("first_match", "last_match", "n_matches")
    ).alias("sessions")
    _SESSIONS.merge(store, sessions.groupBy("id").agg(session_array))


def start_team_sessions(
    results: DataFrame, store: Store, gap_hours: int = 72, every: str | None = None
) -> StreamingQuery:
    """Incrementally sessionize each team's matches. See ``read_team_sessions``.

    A late result can merge two sessions, so the appearance history is stored. Spark's built-in session windows
    need a watermark that would drop such results, cannot count distinct matches, and skew a busy team onto one task.
    """
    appearances = team_appearances(results).select("id", "matchid", "timestamp")
    appearances = appearances.withColumn("period", _period_index(F.col("timestamp")))
    return start_query(
        appearances,
        store,
        _SESSIONS.name,
        partial(_update_sessions, store, gap_hours=gap_hours),
        every,
    )


def read_team_sessions(store: Store) -> DataFrame:
    """Return ``id, first_match, last_match, n_matches`` for every session, including those still open."""
    return _SESSIONS.read(store).select("id", F.inline("sessions"))
