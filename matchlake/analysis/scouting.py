"""Scouting reports for selected teams, based on their matches outside online tournaments after a given date.

The team and date filters are pushed down to the scan, so a report reads only a small part of a large table.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.analysis.filters import (
    TeamIds,
    filter_matches_by_teams,
    offline_matches,
    filter_rows_by_teams,
    normalize_team_ids,
)
from matchlake.analysis.maps import outcome_rates, rank_won_maps, ranked_vetoes
from matchlake.analysis.teams import team_directory, with_team_names
from matchlake.analysis.views import METRICS, WON, prune_stats, scoreboard_lines
from matchlake.operators.describe import QUANTILES, describe
from matchlake.sources.scratch import materialize


def _offline_team_matches(
    matches: DataFrame, tournaments: DataFrame, team_ids: list[str], after: date
) -> DataFrame:
    return offline_matches(
        filter_matches_by_teams(matches, team_ids), tournaments, after
    )


def _filtered_team_directory(results: DataFrame, team_ids: list[str]) -> DataFrame:
    return filter_rows_by_teams(
        team_directory(filter_matches_by_teams(results, team_ids)), "id", team_ids
    )


def _ranked_won_maps(team_matches: DataFrame, team_ids: TeamIds) -> DataFrame:
    return rank_won_maps(
        filter_rows_by_teams(outcome_rates(team_matches), "id", team_ids).filter(
            F.col("result") == WON
        )
    )


def win_rates(
    matches: DataFrame, tournaments: DataFrame, team_ids: TeamIds, after: date
) -> DataFrame:
    """Return each team's win, loss and tie rates per map. The map ``all`` represents whole matches."""
    team_ids = normalize_team_ids(team_ids)
    return filter_rows_by_teams(
        outcome_rates(_offline_team_matches(matches, tournaments, team_ids, after)),
        "id",
        team_ids,
    )


def map_report(
    matches: DataFrame,
    tournaments: DataFrame,
    results: DataFrame,
    team_ids: TeamIds,
    after: date,
) -> DataFrame:
    """Rank each team's maps in three report sections.

    In ``removed`` and ``picked``, ``n`` counts the vetoes and ``value`` is their mean position. In ``won``,
    ``n`` counts the wins and ``value`` is the win rate.
    """
    team_ids = normalize_team_ids(team_ids)
    team_matches = _offline_team_matches(matches, tournaments, team_ids, after)
    columns = ["section", "map", "rank", "n", "value"]
    vetoes = filter_rows_by_teams(ranked_vetoes(team_matches), "id", team_ids).select(
        "id", "action", "map", "rank", "n", "mean_pos"
    )
    wins = _ranked_won_maps(team_matches, team_ids).select(
        "id", "result", "map", "won_rank", "n", "rate"
    )
    sections = vetoes.union(wins).toDF("id", *columns)
    return with_team_names(
        sections, _filtered_team_directory(results, team_ids)
    ).select("id", "name", *columns)


def compare_players(
    matches: DataFrame,
    tournaments: DataFrame,
    results: DataFrame,
    team_ids: TeamIds,
    after: date,
    anchor_id: str | int | None = None,
) -> DataFrame:
    """Compare the teams' players on the maps won by the anchor team, which defaults to the last team given."""
    team_ids = normalize_team_ids(team_ids)
    anchor_ids = team_ids[-1:] if anchor_id is None else normalize_team_ids(anchor_id)
    fields = ["tid", "nick", *METRICS]
    team_matches = _offline_team_matches(
        matches, tournaments, team_ids + anchor_ids, after
    )
    team_matches = materialize(
        team_matches.select(
            "map", "id1", "t1", "id2", "t2", prune_stats(fields).alias("stats")
        )
    )
    won_maps = _ranked_won_maps(team_matches, anchor_ids)
    lines = scoreboard_lines(
        filter_matches_by_teams(team_matches, team_ids), fields, "map"
    )
    summary = describe(
        filter_rows_by_teams(lines, "tid", team_ids), ["tid", "map", "nick"], METRICS
    )
    won_map_summary = summary.join(
        won_maps.select("map", F.col("won_rank").alias("map_rank")), "map"
    )
    return with_team_names(
        won_map_summary, _filtered_team_directory(results, team_ids), "tid", "team_name"
    ).select(
        "map",
        "map_rank",
        "tid",
        "team_name",
        "nick",
        "metric",
        "n",
        "mean",
        "std",
        *QUANTILES
    )
