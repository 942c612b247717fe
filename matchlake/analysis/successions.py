"""Track rosters across team id changes.

When a club rebrands, its old id becomes inactive and the players from its last matches appear under a new id. Matching
on those players is robust to long-term roster turnover and, unlike comparing all-time rosters, also orders the ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.analysis.filters import series_rows
from matchlake.analysis.identities import strip_image_extension
from matchlake.analysis.teams import squad_members
from matchlake.analysis.views import explode_sides
from matchlake.operators.graphs import connected_components
from matchlake.operators.joins import skew_join, semi_join
from matchlake.operators.rows import keep_first, place, union_all
from matchlake.operators.sequences import add_row_number, running_totals
from matchlake.sources.scratch import materialize


def _player_appearances(lineups: DataFrame, matches: DataFrame) -> DataFrame:
    """Return distinct ``id, time, pid`` rows from both tables. Matches with no known players have a null ``pid``."""
    sources = [
        lineups.select("tid", "time", F.explode_outer("pids").alias("pid")),
        squad_members(matches, "time"),
        explode_sides(series_rows(matches), "time").select(
            F.col("id").alias("tid"), "time"
        ),
    ]
    return (
        union_all(sources)
        .select(strip_image_extension("tid").alias("id"), "time", "pid")
        .distinct()
    )


def _roster_overlaps(
    appearances: DataFrame, active_spans: DataFrame, roster_matches: int
) -> DataFrame:
    """Count the players ``shared`` by the final roster of ``predecessor`` and the initial roster of ``id``.

    Each player's initial rosters are numbered chronologically, and each final roster is joined only to the next one.
    A roster that changes id many times therefore produces a chain rather than all pairs of its ids.
    """
    known_appearances = appearances.dropna(subset="pid")

    def get_boundary_roster(is_start: bool) -> DataFrame:
        match_rank = place(["id"], F.asc("time") if is_start else F.desc("time"))
        ranked_times = (
            known_appearances.select("id", "time")
            .distinct()
            .withColumn("place", match_rank)
        )
        members = semi_join(
            known_appearances,
            ranked_times.filter(F.col("place") <= roster_matches),
            ["id", "time"],
        )
        return members.select("id", "pid", F.lit(is_start).alias("begins")).distinct()

    is_start = F.col("begins")
    event_time = F.when(is_start, F.col("first_time")).otherwise(F.col("last_time"))
    order_by = [event_time, "first_time", "last_time", "id", ~is_start]
    roster_events = (
        get_boundary_roster(True)
        .union(get_boundary_roster(False))
        .join(active_spans, "id")
    )
    roster_events = running_totals(
        roster_events, ["pid"], order_by, {"begun": is_start.cast("int")}
    )
    end_events = (
        roster_events.filter(~is_start)
        .select("pid", F.col("begun") + 1, "id")
        .toDF("pid", "begun", "predecessor")
    )
    transitions = skew_join(
        end_events, roster_events.filter(is_start), ["pid", "begun"]
    )
    return transitions.groupBy("predecessor", "id").agg(F.count("*").alias("shared"))


def team_successions(
    lineups: DataFrame, matches: DataFrame, min_shared: int = 3, roster_matches: int = 3
) -> DataFrame:
    """Return each team's active period, ``predecessor``, ``shared`` player count and position in its succession chain.

    An id succeeds another if it starts no earlier than the other ends, and its first ``roster_matches`` lineups share
    at least ``min_shared`` players with the other's last ``roster_matches``. Each id has at most one successor and one
    predecessor, chosen by most shared players, then lowest id. ``club_id`` is the first id in the chain, which has
    ``generation`` 1. Ids parsed from logo URLs are normalized by stripping the image extension.
    """
    appearances = materialize(_player_appearances(lineups, matches))
    active_spans = appearances.groupBy("id").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    edges = _roster_overlaps(appearances, active_spans, roster_matches).filter(
        F.col("shared") >= min_shared
    )
    for partition_key, tiebreaker in ("predecessor", "id"), ("id", "predecessor"):
        edges = keep_first(edges, [partition_key], [-F.col("shared"), tiebreaker])
    teams = materialize(active_spans.join(edges, "id", "left"))
    components = connected_components(
        teams.select(F.coalesce("predecessor", "id").alias("a"), F.col("id").alias("b"))
    )
    chain_members = teams.join(
        components.select(F.col("node").alias("id"), "component"), "id"
    )
    chain_members = add_row_number(
        chain_members, ["component"], ["first_time", "last_time", "id"], "generation"
    )
    chain_roots = chain_members.filter(F.col("generation") == 1).select(
        "component", F.col("id").alias("club_id")
    )
    return skew_join(chain_members, chain_roots, "component").select(
        *teams.columns, "club_id", "generation"
    )
