"""Views of the match table: sides, scoreboard lines, veto steps and distinct matches.

The table has two grains, one series row per match and one row per map, and some matches are duplicated.
Only ``distinct_matches`` and the views built on it deduplicate matches. The other views keep every row, so group
by ``map`` or filter to one grain.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.analysis.filters import series_rows
from matchlake.functions.scores import decode_scores, parse_result
from matchlake.functions.text import integer, number, piece
from matchlake.operators.rows import evaluate_once, keep_first, stack_projections

WON = "won"
LOST = "lost"
PICKED = "picked"
REMOVED = "removed"

# Metrics used to summarize and compare players.
METRICS = ("adr", "k", "d", "kast", "rating")

# Maps each typed scoreboard field to its source field in ``stats`` and an optional parser.
_LINE_FIELDS: dict[str, tuple[str, Callable[[Column], Column] | None]] = {
    "sid": ("sid", None),
    "tid": ("tid", None),
    "pid": ("pid", None),
    "name": ("players", lambda raw: piece(raw, "\n", 0)),
    "nick": ("players", lambda raw: piece(raw, "\n", 1)),
    "k": ("kd", lambda raw: integer(piece(raw, "-", 0))),
    "d": ("kd", lambda raw: integer(piece(raw, "-", 1))),
    "plus_minus": ("plus_minus", integer),
    "adr": ("adr", number),
    "kast": ("kast", lambda raw: number(F.replace(raw, F.lit("%")))),
    "rating": ("rating", number),
    "other": ("other", None),
}


def explode_sides(matches: DataFrame, *keep: str | Column) -> DataFrame:
    """Unpivot each row into one row per side: the ``keep`` columns, team ``id``, ``packed`` score and ``result``."""
    sides = stack_projections(
        *({"id": F.col(f"id{side}"), "packed": F.col(f"t{side}")} for side in (1, 2))
    )
    return matches.select(*keep, sides).withColumn(
        "result", parse_result(F.col("packed"))
    )


def team_results(matches: DataFrame, *keep: str) -> DataFrame:
    """Return ``mid, id, map, result, score, start, ct, t, ot`` and the ``keep`` columns for both teams in each row."""
    return explode_sides(matches, "mid", "map", *keep).select(
        "mid", "id", "map", *decode_scores(F.col("packed")), *keep
    )


def prune_stats(fields: Sequence[str]) -> Column:
    """Prune ``stats`` to the nested columns that ``fields`` need. Exploding the full array would read them all."""
    return F.arrays_zip(
        *dict.fromkeys(f"stats.{_LINE_FIELDS[field][0]}" for field in fields)
    )


def line_fields(fields: Sequence[str]) -> list[Column]:
    """Return typed columns parsed from an exploded ``prune_stats`` element aliased as ``line``."""
    typed_columns = []
    for field in fields:
        source_field, parser = _LINE_FIELDS[field]
        raw = F.col(f"line.{source_field}")
        typed_columns.append((parser(raw) if parser else raw).alias(field))
    return typed_columns


def scoreboard_lines(
    matches: DataFrame,
    fields: Sequence[str],
    *keep: str | Column,
    required: Sequence[str] = (),
) -> DataFrame:
    """Return one row per scoreboard line with the ``keep`` columns and typed fields. Unparseable values are null.

    The ``required`` fields precede the other fields, and lines where any of them is null are dropped.
    """
    fields = [*required, *fields]
    lines = matches.select(*keep, F.explode(prune_stats(fields)).alias("line"))
    typed_columns = line_fields(fields)
    if any(_LINE_FIELDS[field][1] for field in required):
        typed_columns = [evaluate_once(*typed_columns)]
    return lines.select("*", *typed_columns).drop("line").dropna(subset=list(required))


def player_stats(matches: DataFrame, *keep: str) -> DataFrame:
    """Return every scoreboard line with all its fields and the match's ``mid``, ``time`` and ``map``."""
    return scoreboard_lines(
        matches,
        list(_LINE_FIELDS),
        "mid",
        F.timestamp_seconds("time").alias("time"),
        "map",
        *keep,
    )


def veto_steps(matches: DataFrame, *keep: str) -> DataFrame:
    """Parse veto lines such as ``1. Quillmoth removed Belfry`` into ``mid, pos, team, action, map``.

    Only lines with exactly four words are parsed, so steps whose team or map name contains a space are dropped.
    """
    lines = series_rows(matches).select(
        "mid", *keep, F.explode(F.split("veto", "\n")).alias("line")
    )
    steps = lines.select(
        "mid", *keep, evaluate_once(F.split("line", " ").alias("words"))
    ).filter(F.size("words") == 4)
    pos, team, action, map_name = (F.get("words", index) for index in range(4))
    return steps.select(
        "mid",
        integer(pos).alias("pos"),
        team.alias("team"),
        action.alias("action"),
        map_name.alias("map"),
        *keep,
    )


def attributed_veto_steps(matches: DataFrame, *keep: str) -> DataFrame:
    """Resolve each veto step's team name to an ``id``, dropping steps that name neither team in the match."""
    team_id = F.when(F.col("team") == F.col("name1"), F.col("id1")).when(
        F.col("team") == F.col("name2"), F.col("id2")
    )
    steps = veto_steps(matches, "id1", "name1", "id2", "name2", *keep)
    return steps.select(
        "mid", team_id.alias("id"), "pos", "action", "map", *keep
    ).filter(F.isnotnull("id"))


def distinct_matches(matches: DataFrame) -> DataFrame:
    """Return one row per match between two different teams: ``mid, time, eventid, id1, id2, t1, t2, winner``.

    Series rows are deduplicated by keeping the first in sort order. ``winner`` is null unless exactly one side's
    result is ``won``.
    """
    order_by = ["time", "eventid", "id1", "id2", "t1", "t2"]
    deduplicated = keep_first(
        series_rows(matches).select("mid", *order_by), ["mid"], order_by
    ).filter(F.col("id1") != F.col("id2"))
    team1_won, team2_won = (
        parse_result(F.col(score_column)).eqNullSafe(WON)
        for score_column in ("t1", "t2")
    )
    return deduplicated.withColumn(
        "winner",
        F.when(team1_won & ~team2_won, F.col("id1")).when(
            team2_won & ~team1_won, F.col("id2")
        ),
    )


def decided_meetings(matches: DataFrame) -> DataFrame:
    """Return the distinct matches that have a ``winner``, adding a ``loser`` column."""
    loser = F.when(F.col("winner") == F.col("id1"), F.col("id2")).otherwise(
        F.col("id1")
    )
    return (
        distinct_matches(matches)
        .filter(F.isnotnull("winner"))
        .withColumn("loser", loser)
    )


def matches_per_team(matches: DataFrame) -> DataFrame:
    """Unpivot each distinct match into one row per team: ``id, opponent, mid, time, eventid, won, lost``."""
    sides = stack_projections(
        *(
            {"id": F.col(team_column), "opponent": F.col(opponent_column)}
            for team_column, opponent_column in (("id1", "id2"), ("id2", "id1"))
        )
    )
    winner = F.col("winner")
    return (
        distinct_matches(matches)
        .select(sides, "mid", "time", "eventid", winner)
        .withColumns(
            {
                "won": winner.eqNullSafe(F.col("id")),
                "lost": winner.eqNullSafe(F.col("opponent")),
            }
        )
        .drop("winner")
    )
