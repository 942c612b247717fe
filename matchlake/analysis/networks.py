"""Graph analytics on teams and players, connected by matches, squads and roster overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.analysis.teams import squad_members
from matchlake.analysis.views import scoreboard_lines
from matchlake.operators.graphs import connected_components, hop_distances
from matchlake.operators.overlap import find_similar_sets


def team_circuits(results: DataFrame) -> DataFrame:
    """Assign each team a ``circuit``: its connected component in the match graph, labelled by the smallest id."""
    edges = results.select(F.col("id1").alias("a"), F.col("id2").alias("b"))
    return connected_components(edges).toDF("id", "circuit", "n_teams")


def teammate_distance(matches: DataFrame, team: str | int) -> DataFrame:
    """Compute the minimum teammate hops from each player to anyone who has played for the team; null if unreachable."""
    members = squad_members(matches, "mid").withColumnRenamed("pid", "member")
    squad_key = F.concat_ws(" ", F.length("mid"), "mid", "tid")
    distances = hop_distances(
        members.withColumn("group", squad_key),
        members.filter(F.col("tid") == str(team)),
    )
    return distances.toDF("pid", "distance")


def similar_rosters(matches: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find all team pairs whose all-time rosters have a Jaccard similarity of at least ``threshold``."""
    rosters = scoreboard_lines(matches, [], required=["tid", "pid"]).toDF("set", "item")
    return find_similar_sets(rosters, threshold).toDF(
        "team_a", "team_b", "shared", "similarity"
    )
