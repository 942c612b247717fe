"""Entity resolution: group the team ids that belong to the same club.

A renamed team keeps its id and needs no merging. Two ids are linked if any of these rules match:

- ``logo_id``: one is the other plus an image extension, which happens when an id is parsed from a logo URL.
- ``same_name``: they have similar rosters and have used the same name.
- ``rebrand``: they have similar rosters, and one played its last match before the other's first.

Neither a shared name nor roster overlap is sufficient alone: unrelated teams share names, and clubs that swap
rosters remain active at the same time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.analysis.filters import series_rows
from matchlake.analysis.networks import similar_rosters
from matchlake.operators.graphs import connected_components
from matchlake.operators.joins import skew_join, semi_join
from matchlake.operators.rows import stack_projections, union_all
from matchlake.sources.scratch import materialize

_IMAGE_EXTENSION = r"(?i)\.(?:svg|png|gif|jpe?g|webp)\z"


def strip_image_extension(team_id: Column | str) -> Column:
    """Remove the image extension left on a team id parsed from a logo URL."""
    return F.regexp_replace(team_id, _IMAGE_EXTENSION, "")


def _team_appearances(results: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``id, name, mid, time`` for both teams of every result and series row."""
    team_cols = ["id1", "name1", "id2", "name2"]
    result_rows = results.select(
        F.col("matchid").alias("mid"), F.col("timestamp").alias("time"), *team_cols
    )
    projections = [
        {"id": F.col(f"id{side}"), "name": F.col(f"name{side}")} for side in (1, 2)
    ]
    return result_rows.unionByName(
        series_rows(matches).select(result_rows.columns)
    ).select(stack_projections(*projections), "mid", "time")


def _identity_edges(
    appearances: DataFrame, matches: DataFrame, threshold: float, min_shared: int
) -> DataFrame:
    """Return an ``a, b, evidence`` edge for each rule that links two ids to the same club."""
    name_history = materialize(
        appearances.groupBy("id", "name").agg(
            F.min("time").alias("first"), F.max("time").alias("last")
        )
    )
    logo_pairs = (
        name_history.select(
            strip_image_extension("id").alias("a"), F.col("id").alias("b")
        )
        .filter("a != b")
        .distinct()
    )
    candidates = materialize(
        similar_rosters(matches, threshold)
        .filter(F.col("shared") >= min_shared)
        .select(
            strip_image_extension("team_a").alias("a"),
            strip_image_extension("team_b").alias("b"),
        )
    )
    names = name_history.select(
        strip_image_extension("id"), F.regexp_replace(F.lower("name"), r"(?U)\W", "")
    ).distinct()
    same_name_pairs = semi_join(
        skew_join(candidates, names.toDF("a", "name"), "a"),
        names.toDF("b", "name"),
        ["b", "name"],
    )
    active_periods = name_history.groupBy(strip_image_extension("id")).agg(
        F.min("first"), F.max("last")
    )
    dated_pairs = candidates
    for side in ("a", "b"):
        dated_pairs = skew_join(
            dated_pairs,
            active_periods.toDF(side, f"first_{side}", f"last_{side}"),
            side,
        )
    rebrand_pairs = dated_pairs.filter("last_a < first_b OR last_b < first_a")
    pairs_by_evidence = {
        "logo_id": logo_pairs,
        "same_name": same_name_pairs.select("a", "b").distinct(),
        "rebrand": rebrand_pairs.select("a", "b"),
    }
    return union_all(
        pairs.withColumn("evidence", F.lit(evidence))
        for evidence, pairs in pairs_by_evidence.items()
    )


def resolve_team_identities(
    results: DataFrame, matches: DataFrame, threshold: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Return one row per team ``id`` with its club, the ``evidence`` linking it to other ids, and the club's history.

    A club uses the id with the most matches, preferring ids without an image extension, and its most recent name.
    Similar rosters have a Jaccard similarity of at least ``threshold`` and at least ``min_shared`` players in common.
    """
    appearances = materialize(_team_appearances(results, matches).distinct())
    edges = materialize(_identity_edges(appearances, matches, threshold, min_shared))
    components = connected_components(edges).select(
        F.col("node").alias("id"), "component"
    )
    club_appearances = skew_join(appearances, components, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )

    latest = F.max(F.struct("time", "name")).alias("latest")
    teams = club_appearances.groupBy("id", "component").agg(
        latest, F.count_distinct("mid").alias("n_matches")
    )
    clubs = teams.groupBy("component").agg(
        F.min_by(
            "id",
            F.struct(
                F.col("id") != strip_image_extension("id"), -F.col("n_matches"), "id"
            ),
        ).alias("club_id"),
        F.max("latest")["name"].alias("club_name"),
        F.count("*").alias("club_ids"),
    )
    histories = club_appearances.groupBy("component").agg(
        F.count_distinct("mid").alias("club_matches"),
        F.timestamp_seconds(F.min("time")).alias("club_first_seen"),
        F.timestamp_seconds(F.max("time")).alias("club_last_seen"),
    )
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("id"), "evidence")
    evidence = endpoints.groupBy("id").agg(
        F.array_join(F.sort_array(F.collect_set("evidence")), ",").alias("evidence")
    )
    team_details = teams.join(evidence, "id", "left").select(
        "component", "id", "latest.name", "n_matches", "evidence"
    )
    return skew_join(
        team_details, clubs.join(histories, "component"), "component"
    ).drop("component")
