"""Queries about teams."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.analysis import identities, networks, ratings, successions, teams
from matchlake.queries.inputs import table, tables
from matchlake.queries.terms import (
    APPEARANCES,
    LINES,
    MEETINGS,
    FIRST_AND_LAST_SEEN,
    TEAM_MEETINGS,
    TEAM_NAMES,
    count_if,
)

NAME_PATTERN = "ørv|fox$|^qu"

TEAM_DIRECTORY_SQL = f"SELECT * FROM {TEAM_NAMES}"


def team_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one name per team, with the team's first-seen and last-seen timestamps."""
    return teams.team_directory(table(spark, data_dir, "match_results"))


SEARCH_TEAMS_SQL = (
    f"SELECT * FROM {TEAM_NAMES} WHERE regexp_matches(name, '{NAME_PATTERN}', 'i')"
)


def search_teams(
    spark: SparkSession, data_dir: str, pattern: str = NAME_PATTERN
) -> DataFrame:
    """Return the teams whose name matches the regex ``pattern``."""
    return teams.search_teams(team_directory(spark, data_dir), pattern)


TEAM_NAME_HISTORY_SQL = f"""
    SELECT id, name, count(DISTINCT matchid) AS n_matches, {FIRST_AND_LAST_SEEN},
        row_number() OVER (PARTITION BY id ORDER BY max(timestamp) DESC, name) = 1 AS is_latest,
        count(*) OVER (PARTITION BY name) AS n_teams
    FROM {APPEARANCES} GROUP BY id, name"""


def team_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every name each team has used, with first-seen and last-seen timestamps."""
    return teams.team_name_history(table(spark, data_dir, "match_results"))


HEAD_TO_HEAD_SQL = f"""
    SELECT team_a, team_b, count(*) AS played,
        {count_if("winner = team_a")} AS a_won, {count_if("winner = team_b")} AS b_won,
        {count_if("winner IS NULL")} AS undecided, min(time) AS first_time, max(time) AS last_time,
        list(winner ORDER BY time, mid)[-1] AS last_winner
    FROM (SELECT *, least(id1, id2) AS team_a, greatest(id1, id2) AS team_b FROM {MEETINGS}) GROUP BY ALL"""


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate head-to-head results for each pair of teams that have played each other."""
    return teams.head_to_head(table(spark, data_dir, "match_details"))


TEAM_FORM_SQL = f"""
    SELECT id, mid, time, won,
        count(*) OVER last10 AS last10_played, {count_if("won")} OVER last10 AS last10_won,
        count(*) OVER days90 AS days90_played, {count_if("won")} OVER days90 AS days90_won,
        time - lag(time) OVER (PARTITION BY id ORDER BY time, mid) AS rest_seconds
    FROM {TEAM_MEETINGS}
    WINDOW last10 AS (PARTITION BY id ORDER BY time, mid ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
        days90 AS (PARTITION BY id ORDER BY time RANGE BETWEEN 90 * 86400 PRECEDING AND 1 PRECEDING)"""


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's form over the 10 matches and the 90 days preceding each of its matches."""
    return teams.team_form(table(spark, data_dir, "match_details"))


TEAM_STREAKS_SQL = f"""
    WITH counted AS (
        SELECT *, {count_if("NOT won")} OVER (PARTITION BY id ORDER BY time, mid) AS setbacks FROM {TEAM_MEETINGS}),
    streaks AS (
        SELECT id, setbacks, count(*) AS played, {count_if("won")} AS wins,
            list(mid ORDER BY time, mid) FILTER (WHERE won) AS mids
        FROM counted GROUP BY id, setbacks)
    SELECT id, sum(played)::BIGINT AS played, max(wins) AS longest,
        first(mids[1] ORDER BY wins DESC, setbacks) AS from_mid,
        first(mids[-1] ORDER BY wins DESC, setbacks) AS to_mid, arg_max(wins, setbacks) AS ongoing
    FROM streaks GROUP BY id"""


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's longest and current win streaks."""
    return teams.team_streaks(table(spark, data_dir, "match_details"))


LINEUP_RECORDS_SQL = f"""
    SELECT id, lineup, n_players, count(*) AS played, {count_if("won")} AS won,
        min(time) AS first_time, max(time) AS last_time
    FROM {TEAM_MEETINGS} JOIN (
        SELECT mid, tid AS id, string_agg(DISTINCT pid, ',' ORDER BY pid) AS lineup,
            count(DISTINCT pid)::INTEGER AS n_players
        FROM {LINES} WHERE map = 'all' AND pid IS NOT NULL GROUP BY ALL) USING (mid, id)
    GROUP BY ALL"""


def lineup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate match results by team and lineup."""
    return teams.lineup_records(table(spark, data_dir, "match_details"))


def team_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's opponent-adjusted strength."""
    return ratings.team_strengths(table(spark, data_dir, "match_details"))


def monthly_team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rating by month."""
    return ratings.monthly_team_ratings(table(spark, data_dir, "match_details"))


def team_prestige(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's prestige score, giving more weight to wins over high-prestige teams."""
    return ratings.team_prestige(table(spark, data_dir, "match_details"))


TEAM_CIRCUITS_SQL = """
    WITH RECURSIVE links AS (SELECT DISTINCT unnest([id1, id2]) AS id, unnest([id2, id1]) AS other FROM match_results),
    reached AS (
        SELECT id, id AS other FROM links
        UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other)
    SELECT id, min(other) AS circuit, count(*) AS n_teams FROM reached GROUP BY id"""


def team_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components (circuits) of the match graph. Ratings are only comparable within a circuit."""
    return networks.team_circuits(table(spark, data_dir, "match_results"))


SIMILAR_ROSTERS_SQL = f"""
    WITH rosters AS (
        SELECT tid, pid, count(*) OVER (PARTITION BY tid) AS size
        FROM {LINES} WHERE tid IS NOT NULL AND pid IS NOT NULL GROUP BY tid, pid)
    SELECT a.tid AS team_a, b.tid AS team_b, count(*) AS shared, shared / (a.size + b.size - shared) AS similarity
    FROM rosters a JOIN rosters b ON a.pid = b.pid AND a.tid < b.tid
    GROUP BY a.tid, b.tid, a.size, b.size HAVING similarity >= 0.5"""


def similar_rosters(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find pairs of teams whose rosters have a Jaccard similarity of at least ``threshold``."""
    return networks.similar_rosters(table(spark, data_dir, "match_details"), threshold)


def resolve_team_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each team id to its club across rebrands and spurious logo ids, with the club's combined history."""
    return identities.resolve_team_identities(
        *tables(spark, data_dir, "match_results", "match_details")
    )


def team_successions(
    spark: SparkSession, data_dir: str, least_shared: int = 3
) -> DataFrame:
    """Trace the successive team ids each roster has played under, starting from the early lineups."""
    return successions.team_successions(
        *tables(spark, data_dir, "early_lineups", "match_details"), least_shared
    )
