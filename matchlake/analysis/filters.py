"""Filters for the match table. Every filter preserves the input columns, so they chain with ``transform``."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.dates import midnight_epoch_seconds
from matchlake.operators.joins import skew_join, anti_join
from matchlake.schemas import SERIES

ONLINE = "Online"

TeamIds = str | int | Iterable[str | int]


def normalize_team_ids(teams: TeamIds) -> list[str]:
    """Convert one or more team ids to a deduplicated list of strings, the type stored in the tables."""
    team_ids = [teams] if isinstance(teams, str | int) else teams
    return list(dict.fromkeys(map(str, team_ids)))


def series_rows(matches: DataFrame) -> DataFrame:
    """Return the series-level rows, which describe whole matches."""
    return matches.filter(F.col("map") == SERIES)


def map_rows(matches: DataFrame) -> DataFrame:
    """Return the map-level rows."""
    return matches.filter(F.col("map") != SERIES)


def after_date(matches: DataFrame, start_date: date) -> DataFrame:
    """Return matches played strictly after 00:00 UTC on ``start_date``."""
    return matches.filter(F.col("time") > midnight_epoch_seconds(start_date))


def filter_matches_by_teams(matches: DataFrame, teams: TeamIds) -> DataFrame:
    """Return rows with any of the given teams on either side."""
    team_ids = normalize_team_ids(teams)
    return matches.filter(F.col("id1").isin(team_ids) | F.col("id2").isin(team_ids))


def filter_rows_by_teams(df: DataFrame, team_col: str, teams: TeamIds) -> DataFrame:
    """Filter a per-team or per-player table to the given teams, excluding their opponents' rows."""
    return df.filter(F.col(team_col).isin(normalize_team_ids(teams)))


def _online_events(tournaments: DataFrame) -> DataFrame:
    return tournaments.filter(F.col("type") == ONLINE).select(
        F.col("id").alias("eventid")
    )


def exclude_online(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Drop matches whose tournament has any row with the exact type ``Online``. Unknown tournaments are kept."""
    return anti_join(matches, _online_events(tournaments), "eventid")


def with_online_flag(df: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Add ``online``, which is true for the rows that ``exclude_online`` would drop."""
    events = _online_events(tournaments).distinct().withColumn("online", F.lit(True))
    return skew_join(df, events, "eventid", "left").select(
        *df.columns, F.isnotnull("online").alias("online")
    )


def offline_matches(
    matches: DataFrame, tournaments: DataFrame, start_date: date
) -> DataFrame:
    """Return matches outside online tournaments after ``start_date``, used in scouting to assess current form."""
    return exclude_online(after_date(matches, start_date), tournaments)


def team_perspective(matches: DataFrame, team: str | int) -> DataFrame:
    """Return a team's rows, swapped as needed to put it on side 1. A row with it on both sides appears both ways."""
    team = str(team)
    swap_flags = F.array_compact(
        F.array(F.when(F.col("id1") == team, False), F.when(F.col("id2") == team, True))
    )
    oriented_cols = {
        f"{prefix}{side}": F.when(F.col("turn"), F.col(f"{prefix}{other}")).otherwise(
            F.col(f"{prefix}{side}")
        )
        for prefix in ("id", "name", "t")
        for side, other in ((1, 2), (2, 1))
    }
    return (
        filter_matches_by_teams(matches, team)
        .withColumn("turn", F.explode(swap_flags))
        .withColumns(oriented_cols)
        .drop("turn")
    )
