"""Forecast which map a team will remove first in the veto."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.analysis.views import REMOVED, attributed_veto_steps
from matchlake.functions.dates import SECONDS_PER_DAY, midnight_epoch_seconds
from matchlake.operators.joins import skew_join
from matchlake.operators.rows import keep_first
from matchlake.sources.scratch import materialize_measured


def _get_first_removals(matches: DataFrame) -> DataFrame:
    """Return each team's earliest removal in each match as ``mid, id, pos, map, time``."""
    removals = attributed_veto_steps(matches, "time").filter(
        (F.col("action") == REMOVED) & F.isnotnull("pos")
    )
    return keep_first(removals.drop("action"), ["mid", "id"], ["pos", "map", "time"])


def forecast_first_removals(
    matches: DataFrame,
    cutoff: date,
    half_life_days: float = 365,
    pool_window_days: float = 21,
) -> DataFrame:
    """Return ``mid, id, predicted_map, actual_map`` for matches on or after the cutoff, trained on earlier matches.

    The prediction is the team's most frequent first removal, weighted by recency. Maps that no team removed first in
    the last ``pool_window_days`` of the training data have likely left the map pool and are ranked last. Teams with no
    history fall back to the top map across all teams.
    """
    cutoff_ts = midnight_epoch_seconds(cutoff)
    weight = F.pow(
        F.lit(0.5), (cutoff_ts - F.col("time")) / (half_life_days * SECONDS_PER_DAY)
    )
    removal_history, history_stats = materialize_measured(
        _get_first_removals(matches.filter(F.col("time") < cutoff_ts))
        .groupBy("id", "map")
        .agg(F.sum(weight).alias("weight"), F.max("time").alias("last_time")),
        end=F.max("last_time"),
    )
    in_pool = (
        F.max("last_time")
        >= F.lit(history_stats["end"]).cast("long") - pool_window_days * SECONDS_PER_DAY
    )
    map_stats = removal_history.groupBy("map").agg(
        in_pool.alias("in_pool"), F.sum("weight").alias("overall")
    )
    team_predictions = (
        skew_join(removal_history, map_stats, "map")
        .groupBy("id")
        .agg(
            F.max_by("map", F.struct("in_pool", "weight", "overall", "map")).alias(
                "favourite"
            )
        )
    )
    fallback_map = map_stats.select(
        F.max_by("map", F.struct("in_pool", "overall", "map"))
    ).scalar()
    return skew_join(
        _get_first_removals(matches.filter(F.col("time") >= cutoff_ts)),
        team_predictions,
        "id",
        "left",
    ).select(
        "mid",
        "id",
        F.coalesce("favourite", fallback_map).alias("predicted_map"),
        F.col("map").alias("actual_map"),
    )


def removal_accuracy(forecasts: DataFrame) -> DataFrame:
    """Return one row comparing forecast accuracy with a baseline that always predicts the most frequent actual map."""
    per_map = forecasts.groupBy("actual_map").agg(
        F.count("*").alias("removals"),
        F.count_if(F.col("predicted_map") == F.col("actual_map")).alias("correct"),
    )
    n = F.sum("removals")
    return per_map.agg(
        F.coalesce(n, F.lit(0)).alias("n"),
        (F.sum("correct") / n).alias("accuracy"),
        (F.max("removals") / n).alias("baseline_accuracy"),
    )
