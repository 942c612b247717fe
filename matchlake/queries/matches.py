"""Queries that filter, reshape and flatten stored rows."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchlake.analysis import filters, search, views
from matchlake.analysis.search import ResultSearch, TournamentSearch
from matchlake.queries.inputs import PLAYER, RIVAL, SEASON_START, TEAM, table, tables
from matchlake.queries.terms import (
    IS_ONLINE,
    LINES,
    IS_SHORTLISTED,
    SIDES,
    STEPS,
    to_timestamp,
)

RESULT_SEARCHES = {
    "lan_demo": ResultSearch(
        date_from=date(2017, 1, 1),
        date_to=date(2017, 11, 30),
        online=False,
        map="Saltworks",
        with_demo=True,
    ),
    "ladder_team": ResultSearch(online=True, tournament="412", team=TEAM),
    "player": ResultSearch(player=PLAYER),
    "with_stats": ResultSearch(team=RIVAL, with_stats=True),
}
TOURNAMENT_SEARCHES = {
    "big_lan": TournamentSearch(
        date_from=date(2017, 1, 1),
        date_to=date(2017, 12, 31),
        types=("Intl. LAN", "Reg. LAN", "Major"),
        prize_min=10_000,
        prize_max=500_000,
    ),
    "team": TournamentSearch(prize_max=50_000, team=TEAM),
    "player": TournamentSearch(player=PLAYER),
}

OFFLINE_MATCHES_SQL = f"SELECT * FROM match_details WHERE {IS_SHORTLISTED}"


def offline_matches(
    spark: SparkSession, data_dir: str, after: date = SEASON_START
) -> DataFrame:
    """Return matches played after the given date, excluding online tournaments."""
    return filters.offline_matches(
        *tables(spark, data_dir, "match_details", "tournaments"), after
    )


TEAM_PERSPECTIVE_SQL = f"""
    SELECT * FROM match_details WHERE id1 = '{TEAM}'
    UNION ALL SELECT * REPLACE (d.id2 AS id1, d.id1 AS id2, d.name2 AS name1, d.name1 AS name2, d.t2 AS t1, d.t1 AS t2)
    FROM match_details d WHERE d.id2 = '{TEAM}'"""


def team_perspective(spark: SparkSession, data_dir: str, team: str = TEAM) -> DataFrame:
    """Return a team's matches, swapping sides where needed so that it is always on side 1."""
    return filters.team_perspective(table(spark, data_dir, "match_details"), team)


TEAM_RESULTS_SQL = f"SELECT mid, id, map, result, score, start, ct, t, ot FROM {SIDES}"


def team_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the packed scores into one row per team and series or map."""
    return views.team_results(table(spark, data_dir, "match_details"))


PLAYER_STATS_SQL = f"""
    SELECT mid, {to_timestamp("time")} AS time, map, sid, tid, pid, name, nick, k, d, plus_minus, adr, kast, rating, other
    FROM {LINES}"""


def player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the scoreboards into one typed row per player and series or map."""
    return views.player_stats(table(spark, data_dir, "match_details"))


VETO_STEPS_SQL = f"SELECT mid, pos, team, action, map FROM {STEPS}"


def veto_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the veto text into one row per step."""
    return views.veto_steps(table(spark, data_dir, "match_details"))


SELECT_RESULTS_SQL = f"""
    SELECT 'lan_demo' AS search, * FROM match_results
    WHERE {to_timestamp("timestamp")}::DATE BETWEEN '2017-01-01' AND '2017-11-30' AND NOT {IS_ONLINE}
        AND matchid IN (SELECT mid FROM match_details WHERE map = 'Saltworks')
        AND matchid IN (SELECT mid FROM match_details WHERE demoid IS NOT NULL)
    UNION ALL SELECT 'ladder_team', * FROM match_results
    WHERE {IS_ONLINE} AND eventid = '412' AND '{TEAM}' IN (id1, id2)
    UNION ALL SELECT 'player', * FROM match_results WHERE matchid IN (SELECT mid FROM {LINES} WHERE pid = '{PLAYER}')
    UNION ALL SELECT 'with_stats', * FROM match_results
    WHERE '{RIVAL}' IN (id1, id2) AND matchid IN (SELECT mid FROM match_details WHERE len(stats) > 0)"""


def select_results(
    spark: SparkSession,
    data_dir: str,
    searches: Mapping[str, ResultSearch] = RESULT_SEARCHES,
) -> DataFrame:
    """Return the matching stored results for each named search."""
    return search.select_results(
        *tables(spark, data_dir, "match_results", "match_details", "tournaments"),
        searches,
    )


SELECT_TOURNAMENTS_SQL = f"""
    SELECT 'big_lan' AS search, * FROM tournaments
    WHERE year({to_timestamp("timestamp")}) = 2017 AND type IN ('Intl. LAN', 'Reg. LAN', 'Major')
        AND prize BETWEEN 10000 AND 500000
    UNION ALL SELECT 'team', * FROM tournaments
    WHERE prize <= 50000 AND prize <> -1 AND id IN (SELECT eventid FROM match_details WHERE '{TEAM}' IN (id1, id2))
    UNION ALL SELECT 'player', * FROM tournaments WHERE id IN (SELECT eventid FROM {LINES} WHERE pid = '{PLAYER}')"""


def select_tournaments(
    spark: SparkSession,
    data_dir: str,
    searches: Mapping[str, TournamentSearch] = TOURNAMENT_SEARCHES,
) -> DataFrame:
    """Return the matching stored tournaments for each named search."""
    return search.select_tournaments(
        *tables(spark, data_dir, "tournaments", "match_details"), searches
    )
