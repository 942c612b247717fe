"""Search stored results and tournaments using the same criteria as the source site's filters.

A search's criteria are combined with AND, and ranges are inclusive. Multiple named searches are evaluated in a
single pass over each table.
"""

import operator
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.analysis.filters import with_online_flag
from matchlake.functions.dates import SECONDS_PER_DAY, midnight_epoch_seconds
from matchlake.operators.joins import skew_join


def _date_range_filters(
    date_from: date | None, date_to: date | None
) -> Iterable[Column]:
    if date_from is not None:
        yield F.col("timestamp") >= midnight_epoch_seconds(date_from)
    if date_to is not None:
        yield F.col("timestamp") < midnight_epoch_seconds(date_to) + SECONDS_PER_DAY


def _has_team(team_id: str) -> Column:
    return (F.col("id1") == team_id) | (F.col("id2") == team_id)


def _has_player(player_id: str) -> Column:
    return F.array_contains("stats.pid", player_id)


@dataclass(frozen=True)
class ResultSearch:
    """Optional search criteria for results. A result from an unknown tournament is treated as not ``online``."""

    date_from: date | None = None
    date_to: date | None = None
    online: bool | None = None
    tournament: str | None = None
    team: str | None = None
    map: str | None = None
    player: str | None = None
    with_demo: bool = False
    with_stats: bool = False

    def on_row(self) -> Iterable[Column]:
        """Yield predicates on the result row."""
        yield from _date_range_filters(self.date_from, self.date_to)
        if self.online is not None:
            yield F.col("online") == self.online
        if self.tournament is not None:
            yield F.col("eventid") == self.tournament
        if self.team is not None:
            yield _has_team(self.team)

    def on_details(self) -> Iterable[Column]:
        """Yield predicates that must each hold for at least one of the match's detail rows."""
        if self.map is not None:
            yield F.col("map") == self.map
        if self.player is not None:
            yield _has_player(self.player)
        if self.with_demo:
            yield F.isnotnull("demoid")
        if self.with_stats:
            yield F.array_size("stats.pid") > 0


@dataclass(frozen=True)
class TournamentSearch:
    """Optional search criteria for tournaments. Setting either prize bound excludes non-cash prizes."""

    date_from: date | None = None
    date_to: date | None = None
    types: Collection[str] | None = None
    prize_min: int | None = None
    prize_max: int | None = None
    team: str | None = None
    player: str | None = None

    def on_row(self) -> Iterable[Column]:
        """Yield predicates on the tournament row."""
        yield from _date_range_filters(self.date_from, self.date_to)
        is_cash_prize = F.col("prize") != -1
        if self.types is not None:
            yield F.col("type").isin(list(self.types))
        if self.prize_min is not None:
            yield is_cash_prize & (F.col("prize") >= self.prize_min)
        if self.prize_max is not None:
            yield is_cash_prize & (F.col("prize") <= self.prize_max)

    def on_details(self) -> Iterable[Column]:
        """Yield predicates that must each hold for at least one of the tournament's match rows."""
        if self.team is not None:
            yield _has_team(self.team)
        if self.player is not None:
            yield _has_player(self.player)


def _run_searches(
    df: DataFrame,
    join_key: str,
    matches: DataFrame,
    match_key: str,
    searches: Mapping[str, ResultSearch | TournamentSearch],
) -> DataFrame:
    """Return each row once per search it satisfies. Details are pre-aggregated to one flag per predicate and key."""
    flags, search_labels = {}, []
    for name, search in searches.items():
        search_flags = {
            f"_met{len(flags) + index}": predicate
            for index, predicate in enumerate(search.on_details())
        }
        flags.update(search_flags)
        search_labels.append(
            F.when(
                reduce(
                    operator.and_,
                    [*search.on_row(), *map(F.col, search_flags)],
                    F.lit(True),
                ),
                name,
            )
        )
    flagged = df
    if flags:
        flags_by_key = (
            matches.filter(reduce(operator.or_, flags.values()))
            .groupBy(F.col(match_key).alias(join_key))
            .agg(
                *(F.bool_or(predicate).alias(flag) for flag, predicate in flags.items())
            )
        )
        flagged = skew_join(df, flags_by_key, join_key, "left")
    matched_searches = F.array_compact(F.array(*search_labels).cast("array<string>"))
    return flagged.select(F.explode(matched_searches).alias("search"), *df.columns)


def select_results(
    results: DataFrame,
    matches: DataFrame,
    tournaments: DataFrame,
    searches: Mapping[str, ResultSearch],
) -> DataFrame:
    """Return the result rows that satisfy each search, with its name in ``search``."""
    if any(search.online is not None for search in searches.values()):
        results = with_online_flag(results, tournaments)
    return _run_searches(results, "matchid", matches, "mid", searches).drop("online")


def select_tournaments(
    tournaments: DataFrame, matches: DataFrame, searches: Mapping[str, TournamentSearch]
) -> DataFrame:
    """Return the tournament rows that satisfy each search, with its name in ``search``."""
    return _run_searches(tournaments, "id", matches, "eventid", searches)
