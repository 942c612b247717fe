"""Player profiles: standardised feature vectors of mean kills, deaths, damage and KAST per map."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.analysis.filters import map_rows
from matchlake.analysis.views import scoreboard_lines
from matchlake.operators.neighbours import nearest_neighbours
from matchlake.sources.scratch import materialize_measured

PROFILE_METRICS = ("k", "d", "adr", "kast")
MEAN_COLUMNS = [f"mean_{metric}" for metric in PROFILE_METRICS]
# A standard deviation this small relative to the mean is floating-point noise from summation order.
_EPSILON = 1e-13


def player_profiles(matches: DataFrame, min_maps: int = 5) -> DataFrame:
    """Return each player's ``maps`` count, four metric means, and their z-scores as ``point``.

    Only players with at least ``min_maps`` complete scoreboard lines are included.
    """
    players = (
        scoreboard_lines(map_rows(matches), [], required=["pid", *PROFILE_METRICS])
        .groupBy("pid")
        .agg(
            F.count("*").alias("maps"),
            *(
                F.avg(metric).alias(mean_col)
                for metric, mean_col in zip(PROFILE_METRICS, MEAN_COLUMNS)
            ),
        )
        .filter(F.col("maps") >= min_maps)
    )
    players, global_stats = materialize_measured(
        players,
        centre=F.array(*map(F.avg, MEAN_COLUMNS)),
        spread=F.array(*map(F.stddev_pop, MEAN_COLUMNS)),
    )
    z_scores = [
        (
            (F.col(mean_col) - mean) / stddev
            if stddev and stddev > _EPSILON * abs(mean)
            else F.lit(0.0)
        )
        for mean_col, mean, stddev in zip(
            MEAN_COLUMNS, global_stats["centre"], global_stats["spread"]
        )
    ]
    return players.withColumn("point", F.array(*z_scores))


def similar_players(matches: DataFrame, k: int = 5) -> DataFrame:
    """Return each player's ``k`` nearest neighbours by profile as ``pid, rank, other_pid, distance``."""
    points = player_profiles(matches).select(F.col("pid").alias("id"), "point")
    return nearest_neighbours(points, k).toDF("pid", "rank", "other_pid", "distance")


def player_styles(matches: DataFrame, n_clusters: int = 4, seed: int = 0) -> DataFrame:
    """Cluster the profiles with k-means and return each player's means and zero-based ``cluster``."""
    profiles = player_profiles(matches)
    if profiles.filter(F.exists("point", lambda z_score: z_score != 0)).isEmpty():
        # Spark's k-means fails unless at least two points differ.
        return profiles.drop("point").withColumn("cluster", F.lit(0))
    profiles = profiles.withColumn("point", array_to_vector("point"))
    kmeans = KMeans(
        featuresCol="point",
        predictionCol="cluster",
        k=n_clusters,
        seed=seed,
        maxIter=100,
        tol=0.005,
    )
    return kmeans.fit(profiles).transform(profiles).drop("point")


def style_profiles(styled_players: DataFrame) -> DataFrame:
    """Return each cluster's player count and the averages of its players' means."""
    return styled_players.groupBy("cluster").agg(
        F.count("*").alias("players"),
        *(F.avg(mean_col).alias(mean_col) for mean_col in MEAN_COLUMNS),
    )
