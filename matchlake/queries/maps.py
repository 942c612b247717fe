"""Queries about maps and vetoes."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.analysis import maps
from matchlake.queries.inputs import table
from matchlake.queries.terms import (
    SIDES,
    STEPS,
    count_if,
    decode_score,
    to_timestamp,
    month,
)

OUTCOME_RATES_SQL = f"""
    SELECT *, CASE WHEN result = 'won' THEN
        row_number() OVER (PARTITION BY id, result ORDER BY rate DESC, map) END::INTEGER AS won_rank
    FROM (
        SELECT id, map, result, count(*) AS n, (sum(count(*)) OVER (PARTITION BY id, map))::BIGINT AS total,
            n / total AS rate
        FROM {SIDES} GROUP BY id, map, result)
    WHERE result IS NOT NULL"""


def outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's win, loss and tie rates per map, with its maps ranked by win rate."""
    return maps.rank_won_maps(
        maps.outcome_rates(table(spark, data_dir, "match_details"))
    )


VETO_STATS_SQL = f"SELECT team, map, action, count(pos) AS pos_count, avg(pos) AS pos_mean FROM {STEPS} GROUP BY ALL"


def veto_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean position of veto steps per team name, map and action."""
    return maps.veto_stats(table(spark, data_dir, "match_details"))


RANKED_VETOES_SQL = f"""
    SELECT id, action, map, count(pos) AS n, avg(pos) AS mean_pos,
        row_number() OVER (PARTITION BY id, action ORDER BY count(pos) DESC, map)::INTEGER AS rank
    FROM {STEPS} WHERE id IS NOT NULL AND action IN ('removed', 'picked') GROUP BY id, action, map"""


def ranked_vetoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each team's removed and picked maps by descending frequency, across all of the team's names."""
    return maps.ranked_vetoes(table(spark, data_dir, "match_details"))


PICK_OUTCOMES_SQL = f"""
    SELECT id, map,
        CASE WHEN list_contains(pickers, id) THEN 'own' WHEN pickers IS NULL THEN 'none' ELSE 'opponent'
        END AS picked_by,
        count(*) AS played, {count_if("result = 'won'")} AS won, won / played AS rate
    FROM {SIDES} LEFT JOIN (
        SELECT mid, map, list(id) AS pickers FROM {STEPS}
        WHERE action = 'picked' AND id IS NOT NULL GROUP BY ALL) USING (mid, map)
    WHERE map <> 'all' GROUP BY id, map, picked_by"""


def pick_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's win rate per map, split by whether the team, its opponent or neither picked it."""
    return maps.pick_outcomes(table(spark, data_dir, "match_details"))


MAP_SIDE_BALANCE_SQL = f"""
    SELECT map, date_trunc('quarter', {to_timestamp("time")})::DATE AS quarter, count(*) AS played,
        {count_if("a.ot IS NOT NULL OR b.ot IS NOT NULL")} AS overtimes,
        coalesce(sum(a.ct::BIGINT + b.ct + 0 * a.t * b.t), 0)::BIGINT AS ct_rounds,
        coalesce(sum(a.t::BIGINT + b.t + 0 * a.ct * b.ct), 0)::BIGINT AS t_rounds,
        ct_rounds / nullif(ct_rounds + t_rounds, 0) AS ct_share,
        {count_if("a.start = 'ct'")} + {count_if("b.start = 'ct'")} AS ct_starts,
        {count_if("a.start = 'ct' AND a.result = 'won'")}
            + {count_if("b.start = 'ct' AND b.result = 'won'")} AS ct_start_wins
    FROM (SELECT map, time, {decode_score("t1")} AS a, {decode_score("t2")} AS b FROM match_details WHERE map <> 'all')
    GROUP BY map, quarter"""


def map_side_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each map's CT-side advantage and overtime count by quarter."""
    return maps.map_side_balance(table(spark, data_dir, "match_details"))


MAP_POOL_TRENDS_SQL = f"""
    WITH counts AS (
        SELECT {month("time")} AS month, map, {count_if("action IS NULL")} AS played,
            {count_if("action = 'picked'")} AS picked, {count_if("action = 'removed'")} AS removed
        FROM (
            SELECT time, map, action FROM {STEPS} WHERE action IN ('picked', 'removed')
            UNION ALL SELECT time, map, NULL FROM match_details WHERE map <> 'all')
        GROUP BY ALL),
    shares AS (SELECT *, played / nullif(sum(played) OVER (PARTITION BY month), 0) AS share FROM counts)
    SELECT now.*, earlier.share AS prev_share
    FROM shares now LEFT JOIN shares earlier
        ON earlier.map = now.map AND earlier.month + INTERVAL 1 MONTH = now.month"""


def map_pool_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each map is played, picked and removed per month."""
    return maps.map_pool_trends(table(spark, data_dir, "match_details"))


TEAM_ROLE_STRENGTHS_SQL = f"""
    WITH played AS (SELECT *, {decode_score("t1")} AS one, {decode_score("t2")} AS two FROM match_details WHERE map <> 'all')
    SELECT id, map, count(*) AS played,
        sum(a.ct) FILTER (WHERE b.t IS NOT NULL) / nullif(sum(a.ct::BIGINT + b.t), 0) AS ct_share,
        sum(a.t) FILTER (WHERE b.ct IS NOT NULL) / nullif(sum(a.t::BIGINT + b.ct), 0) AS t_share,
        count(coalesce(a.ot, b.ot)) AS overtimes,
        count(coalesce(a.ot, b.ot)) FILTER (WHERE a.result = 'won') AS overtime_wins
    FROM (SELECT id1 AS id, map, one AS a, two AS b FROM played UNION ALL SELECT id2, map, two, one FROM played)
    GROUP BY id, map"""


def team_role_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's CT and T round win rates and overtime record per map."""
    return maps.team_role_strengths(table(spark, data_dir, "match_details"))
