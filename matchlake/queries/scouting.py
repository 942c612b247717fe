"""Queries for opponent scouting and matchup reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchlake.analysis import matchups, scouting
from matchlake.plans.publish import publish_scouting_report
from matchlake.queries.inputs import RIVAL, SEASON_START, TEAMS, output_folder, tables
from matchlake.queries.terms import (
    IS_ONLINE,
    LINES,
    IS_SHORTLISTED,
    SIDES,
    STATISTICS,
    STEPS,
    TEAM_MEETINGS,
    TEAM_NAMES,
    count_if,
    unpivot_metrics,
)

SCOUTING_WIN_RATES_SQL = f"""
    SELECT id, map, result, count(*) AS n, (sum(count(*)) OVER (PARTITION BY id, map))::BIGINT AS total,
        n / total AS rate
    FROM {SIDES} WHERE {IS_SHORTLISTED} AND id IN {TEAMS}
    GROUP BY id, map, result QUALIFY result IS NOT NULL"""


def scouting_win_rates(
    spark: SparkSession,
    data_dir: str,
    teams: Sequence[str] = TEAMS,
    after: date = SEASON_START,
) -> DataFrame:
    """Compute each team's win, loss and tie rates per map after the given date, excluding online tournaments."""
    return scouting.win_rates(
        *tables(spark, data_dir, "match_details", "tournaments"), teams, after
    )


SCOUTING_REPORT_SQL = f"""
    SELECT id, name, section, map,
        row_number() OVER (PARTITION BY id, section ORDER BY merit DESC, map)::INTEGER AS rank, n, value
    FROM (
        SELECT id, action AS section, map, count(pos) AS n, avg(pos) AS value, count(pos) AS merit
        FROM {STEPS} WHERE {IS_SHORTLISTED} AND id IN {TEAMS} AND action IN ('removed', 'picked') GROUP BY ALL
        UNION ALL SELECT id, result, map, n, rate, rate FROM ({SCOUTING_WIN_RATES_SQL}) WHERE result = 'won')
    LEFT JOIN {TEAM_NAMES} USING (id)"""


def scouting_report(
    spark: SparkSession,
    data_dir: str,
    teams: Sequence[str] = TEAMS,
    after: date = SEASON_START,
    out_dir: str | None = None,
) -> DataFrame:
    """Write each team's maps ranked by bans, picks and win rate after the given date, excluding online tournaments."""
    return publish_scouting_report(
        spark, data_dir, teams, after, output_folder(spark, out_dir)
    )


SCOUTING_PLAYERS_SQL = f"""
    SELECT map, map_rank, tid, names.name AS team_name, nick, metric, {STATISTICS}
    FROM {unpivot_metrics(LINES)}
    JOIN (
        SELECT map, row_number() OVER (ORDER BY rate DESC, map)::INTEGER AS map_rank
        FROM ({SCOUTING_WIN_RATES_SQL}) WHERE id = '{RIVAL}' AND result = 'won') USING (map)
    LEFT JOIN {TEAM_NAMES} names ON names.id = tid
    WHERE {IS_SHORTLISTED} AND (id1 IN {TEAMS} OR id2 IN {TEAMS}) AND tid IN {TEAMS} AND nick IS NOT NULL
    GROUP BY ALL"""


def scouting_players(
    spark: SparkSession,
    data_dir: str,
    teams: Sequence[str] = TEAMS,
    after: date = SEASON_START,
    anchor: str | None = None,
) -> DataFrame:
    """Compare the teams' players on maps where ``anchor`` (by default the last of ``teams``) has a win."""
    return scouting.compare_players(
        *tables(spark, data_dir, "match_details", "tournaments", "match_results"),
        teams,
        after,
        anchor,
    )


MATCHUP_MAP_REPORTS_SQL = f"""
    SELECT request_id, map,
        {count_if("id = team_a")} AS a_played, {count_if("id = team_a AND result = 'won'")} AS a_won,
        a_won / nullif(a_played, 0) AS a_rate,
        {count_if("id = team_b")} AS b_played, {count_if("id = team_b AND result = 'won'")} AS b_won,
        b_won / nullif(b_played, 0) AS b_rate
    FROM (SELECT *, unnest(list_distinct([team_a, team_b])) AS id FROM matchups) JOIN {SIDES} USING (id)
    WHERE time > epoch(after_date) AND NOT {IS_ONLINE}
    GROUP BY request_id, map"""


def matchup_map_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rates per map for each requested matchup, using matches after its ``after_date``."""
    return matchups.matchup_map_reports(
        *tables(spark, data_dir, "matchups", "match_details", "tournaments")
    )


MATCHUP_VETO_REPORTS_SQL = f"""
    SELECT request_id, id, action, map, count(pos) AS n, avg(pos) AS mean_pos,
        row_number() OVER (PARTITION BY request_id, id, action ORDER BY count(pos) DESC, map)::INTEGER AS rank
    FROM (SELECT *, unnest(list_distinct([team_a, team_b])) AS id FROM matchups) JOIN {STEPS} USING (id)
    WHERE time > epoch(after_date) AND NOT {IS_ONLINE} AND action IN ('removed', 'picked')
    GROUP BY request_id, id, action, map"""


def matchup_veto_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank map bans and picks for each requested matchup, using matches after its ``after_date``."""
    return matchups.matchup_veto_reports(
        *tables(spark, data_dir, "matchups", "match_details", "tournaments")
    )


MATCHUP_PLAYER_REPORTS_SQL = f"""
    SELECT request_id, tid AS id, map, pid, count(*) AS maps, avg(adr) AS mean_adr, avg(k) AS mean_k, avg(d) AS mean_d,
        avg(kast) AS mean_kast, avg(rating) AS mean_rating
    FROM (SELECT *, unnest(list_distinct([team_a, team_b])) AS tid FROM matchups) JOIN {LINES} USING (tid)
    WHERE time > epoch(after_date) AND NOT {IS_ONLINE} AND map <> 'all' AND pid IS NOT NULL
    GROUP BY request_id, tid, map, pid"""


def matchup_player_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean player metrics per map for each requested matchup, using matches after its ``after_date``."""
    return matchups.matchup_player_reports(
        *tables(spark, data_dir, "matchups", "match_details", "tournaments")
    )


COMMON_OPPONENTS_SQL = f"""
    WITH per_opponent AS (
        SELECT request_id, opponent,
            {count_if("id = team_a")} AS a_played, {count_if("id = team_a AND won")} AS a_won,
            {count_if("id = team_b")} AS b_played, {count_if("id = team_b AND won")} AS b_won
        FROM (SELECT *, unnest(list_distinct([team_a, team_b])) AS id FROM matchups) JOIN {TEAM_MEETINGS} USING (id)
        WHERE time > epoch(after_date) AND opponent NOT IN (team_a, team_b)
        GROUP BY request_id, opponent HAVING a_played > 0 AND b_played > 0)
    SELECT request_id, count(opponent) AS opponents,
        coalesce(sum(a_played), 0)::BIGINT AS a_played, coalesce(sum(a_won), 0)::BIGINT AS a_won,
        coalesce(sum(b_played), 0)::BIGINT AS b_played, coalesce(sum(b_won), 0)::BIGINT AS b_won
    FROM matchups LEFT JOIN per_opponent USING (request_id) GROUP BY request_id"""


def common_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both teams' results against common opponents for each requested matchup."""
    return matchups.common_opponents(
        *tables(spark, data_dir, "matchups", "match_details")
    )
