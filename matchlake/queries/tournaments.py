"""Queries about tournaments."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.analysis import tournaments
from matchlake.queries.inputs import table, tables
from matchlake.queries.terms import (
    LINES,
    TEAM_MEETINGS,
    count_if,
    to_timestamp,
    latest_rows,
)

TOURNAMENT_STANDINGS_SQL = f"""
    SELECT eventid, records.id, name AS event_name, type AS event_type, played, won, lost,
        rank() OVER (PARTITION BY eventid ORDER BY won DESC, lost)::INTEGER AS rank
    FROM (
        SELECT eventid, id, count(*) AS played, {count_if("won")} AS won, {count_if("lost")} AS lost
        FROM {TEAM_MEETINGS} GROUP BY eventid, id) records
    LEFT JOIN {latest_rows("tournaments", "id")} events ON events.id = eventid"""


def tournament_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the teams in each tournament by matches won."""
    return tournaments.tournament_standings(
        *tables(spark, data_dir, "match_details", "tournaments")
    )


TOURNAMENT_TOP_PLAYERS_SQL = f"""
    SELECT eventid, row_number() OVER (PARTITION BY eventid ORDER BY millionths / maps DESC, pid)::INTEGER AS rank,
        pid, maps, millionths / maps / 1e6 AS mean_rating, kills, deaths
    FROM (
        SELECT eventid, pid, count(*) AS maps, sum((rating * 1e6)::HUGEINT) AS millionths,
            coalesce(sum(k), 0)::BIGINT AS kills, coalesce(sum(d), 0)::BIGINT AS deaths
        FROM {LINES} WHERE map <> 'all' AND pid IS NOT NULL AND rating IS NOT NULL GROUP BY ALL HAVING maps >= 3)
    QUALIFY rank <= 5"""


def tournament_top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five players in each tournament by mean rating."""
    return tournaments.tournament_top_players(table(spark, data_dir, "match_details"))


PRIZE_TOTALS_SQL = f"""
    SELECT (3 - grouping(year) - grouping(type) - grouping(flag))::INTEGER AS level, year, type, flag,
        count(*) AS n_tournaments, {count_if("prize >= 0")} AS n_cash,
        coalesce(sum(greatest(prize, 0)), 0)::BIGINT AS prize_total, coalesce(sum(matches), 0)::BIGINT AS n_matches
    FROM (
        SELECT *, year({to_timestamp("timestamp")})::INTEGER AS year,
            (SELECT count(DISTINCT matchid) FROM match_results WHERE eventid = id) AS matches
        FROM {latest_rows("tournaments", "id")})
    GROUP BY ROLLUP (year, type, flag)"""


def prize_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up prize money and match counts by year, tournament type and country, with subtotals."""
    return tournaments.prize_totals(
        *tables(spark, data_dir, "tournaments", "match_results")
    )
