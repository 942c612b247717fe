"""Queries about players."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchlake.analysis import networks, players, sketches
from matchlake.queries.inputs import TEAM, output_folder, table
from matchlake.queries.terms import (
    IS_ONLINE,
    LINES,
    STATISTICS,
    count_if,
    to_timestamp,
    unpivot_metrics,
)
from matchlake.sources.tables import write_table

PLAYER_DIRECTORY_SQL = f"""
    SELECT pid, any_value(name ORDER BY time DESC, name DESC) AS name,
        any_value(nick ORDER BY time DESC, nick DESC) AS nick, any_value(tid ORDER BY time DESC, tid DESC) AS tid,
        {to_timestamp("min(time)")} AS first_seen, {to_timestamp("max(time)")} AS last_seen
    FROM {LINES} WHERE map = 'all' AND pid IS NOT NULL GROUP BY pid"""


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest name, nickname and team for each player id."""
    return players.player_directory(table(spark, data_dir, "match_details"))


PLAYER_SUMMARY_SQL = f"""
    SELECT tid, map, nick, metric, {STATISTICS}
    FROM {unpivot_metrics(LINES)} WHERE tid IS NOT NULL AND nick IS NOT NULL GROUP BY ALL"""


def player_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each player's metrics by team and map."""
    return players.player_summary(table(spark, data_dir, "match_details"))


ANALYZE_TEAM_SQL = f"""
    SELECT id, map, metric, {STATISTICS}
    FROM (SELECT *, unnest([id1, id2]) AS id FROM {unpivot_metrics(LINES)}) WHERE map <> 'all' AND tid = id GROUP BY ALL"""


def analyze_team(
    spark: SparkSession, data_dir: str, teams: Sequence[str] | None = None
) -> DataFrame:
    """Compute summary statistics for player metrics by team and map, optionally filtered to ``teams``."""
    return players.team_map_summary(table(spark, data_dir, "match_details"), teams)


PLAYER_FORM_SQL = f"""
    WITH rated AS (
        SELECT pid, {to_timestamp("time")}::DATE AS day, rating
        FROM {LINES} WHERE map <> 'all' AND pid IS NOT NULL AND rating IS NOT NULL)
    SELECT pid, days.day, {count_if("rated.day = days.day")} AS maps,
        avg(rating) FILTER (WHERE rated.day = days.day) AS day_rating, count(*) AS maps_90, avg(rating) AS rating_90
    FROM (SELECT DISTINCT pid, day FROM rated) days JOIN rated USING (pid)
    WHERE days.day - rated.day BETWEEN 0 AND 89 GROUP BY pid, days.day"""


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's daily and rolling 90-day average rating for each day played."""
    return players.player_form(table(spark, data_dir, "match_details"))


PLAYER_STINTS_SQL = f"""
    WITH moves AS (
        SELECT *, tid IS DISTINCT FROM lag(tid) OVER (PARTITION BY pid ORDER BY time, mid, tid) AS moved
        FROM (
            SELECT DISTINCT pid, tid, mid, time FROM {LINES} WHERE map = 'all' AND pid IS NOT NULL AND tid IS NOT NULL))
    SELECT pid, stint, tid, min(time) AS first_time, max(time) AS last_time, count(*) AS appearances,
        lag(tid) OVER (PARTITION BY pid ORDER BY stint) AS prev_tid
    FROM (SELECT *, ({count_if("moved")} OVER (PARTITION BY pid ORDER BY time, mid, tid))::INTEGER AS stint FROM moves)
    GROUP BY pid, stint, tid"""


def player_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each player's consecutive appearances for the same team into stints."""
    return players.player_stints(table(spark, data_dir, "match_details"))


PLAYER_ONLINE_SPLIT_SQL = f"""
    SELECT pid, {count_if("online")} AS online_maps, {count_if("NOT online")} AS offline_maps,
        avg(rating) FILTER (WHERE online) AS online_rating, avg(rating) FILTER (WHERE NOT online) AS offline_rating,
        avg(adr) FILTER (WHERE online) AS online_adr, avg(adr) FILTER (WHERE NOT online) AS offline_adr
    FROM (SELECT *, {IS_ONLINE} AS online FROM {LINES}) WHERE map <> 'all' AND pid IS NOT NULL GROUP BY pid"""


def player_online_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's metrics separately for online and offline matches."""
    return players.player_online_split(
        table(spark, data_dir, "match_details"), table(spark, data_dir, "tournaments")
    )


def teammate_distance(
    spark: SparkSession, data_dir: str, team: str = TEAM
) -> DataFrame:
    """Compute each player's shortest distance in the teammate graph to anyone who has played for ``team``."""
    return networks.teammate_distance(table(spark, data_dir, "match_details"), team)


def approx_map_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate quartiles and top percentile of player metrics for each map."""
    return sketches.map_benchmarks(table(spark, data_dir, "match_details"))


def approx_active_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write monthly activity sketches and use them to estimate active player and team counts per period."""
    activity_df = sketches.monthly_activity(table(spark, data_dir, "match_details"))
    return sketches.active_players(
        write_table(activity_df, output_folder(spark, out_dir), "monthly_activity")
    )


def approx_busiest_players(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find players with more than ``share`` of all maps played, in a single pass with bounded memory."""
    return sketches.busiest_players(table(spark, data_dir, "match_details"), share)
