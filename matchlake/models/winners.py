"""Forecast match winners.

A team's form consists of its recency-weighted win-loss balance and map score margin. A logistic regression converts
the difference between two teams' forms into a win probability.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.analysis.filters import map_rows
from matchlake.analysis.views import decided_meetings, distinct_matches
from matchlake.functions.dates import SECONDS_PER_DAY, midnight_epoch_seconds
from matchlake.functions.scores import parse_score
from matchlake.operators.joins import skew_join
from matchlake.operators.rows import stack_projections
from matchlake.sources.scratch import materialize, create_small_table

_HALF_LIFE_SECONDS = 365 * SECONDS_PER_DAY
# Pseudo-count of drawn matches added to every team, which shrinks form towards zero for teams with little history.
_PRIOR_MATCHES = 6
_FORM_METRICS = ("balance", "margin")
_SIGN_OF_SIDE = {1: 1, 2: -1}
_FORM_SCHEMA = "id string, form struct<weight: double, balance: double, margin: double>"


def _compute_weighted_outcomes(matches: DataFrame, cutoff_ts: int) -> DataFrame:
    """Return the decay ``weight`` and side 1's weighted ``balance`` and ``margin`` per decided match before the cutoff."""
    history = matches.filter(F.col("time") < cutoff_ts)
    score_diff = parse_score(F.col("t1")).cast("long") - parse_score(F.col("t2"))
    avg_margins = (
        map_rows(history)
        .groupBy("mid", "id1", "id2")
        .agg(F.avg(score_diff).alias("lead"))
    )
    side1_won = (F.col("winner") == F.col("id1")).cast("double")
    weight = F.pow(F.lit(0.5), (cutoff_ts - F.col("time")) / _HALF_LIFE_SECONDS)
    return (
        decided_meetings(history)
        .join(avg_margins, ["mid", "id1", "id2"], "left")
        .select(
            "id1",
            "id2",
            side1_won.alias("label"),
            weight.alias("weight"),
            (weight * (2 * side1_won - 1)).alias("balance"),
            (weight * F.coalesce("lead", F.lit(0))).alias("margin"),
        )
    )


def _compute_team_forms(outcomes: DataFrame) -> DataFrame:
    """Sum the match weights and weighted metrics into a ``form`` struct per team ``id``."""
    projections = [
        {
            "id": F.col(f"id{side}"),
            "weight": F.col("weight"),
            **{name: sign * F.col(name) for name in _FORM_METRICS},
        }
        for side, sign in _SIGN_OF_SIDE.items()
    ]
    sums = F.struct(*(F.sum(name).alias(name) for name in ("weight", *_FORM_METRICS)))
    return (
        outcomes.select(stack_projections(*projections))
        .groupBy("id")
        .agg(sums.alias("form"))
    )


def _with_features(matches: DataFrame, forms: DataFrame) -> DataFrame:
    """Add the leave-one-out differences in team form as ``features``, excluding each match's own contribution."""
    for side in _SIGN_OF_SIDE:
        matches = skew_join(
            matches, forms.toDF(f"id{side}", f"form{side}"), f"id{side}", "left"
        )

    def leave_one_out_mean(side: int, metric: str) -> Column:
        other_matches_sum = F.col(f"form{side}.{metric}") - _SIGN_OF_SIDE[side] * F.col(
            metric
        )
        return F.coalesce(
            other_matches_sum
            / (F.col(f"form{side}.weight") - F.col("weight") + _PRIOR_MATCHES),
            F.lit(0.0),
        )

    return matches.withColumn(
        "features",
        F.array(
            *(
                leave_one_out_mean(1, metric) - leave_one_out_mean(2, metric)
                for metric in _FORM_METRICS
            )
        ),
    )


def train_winner_model(matches: DataFrame, cutoff: date, model_dir: str) -> None:
    """Train on matches before the cutoff, and save the team forms and regression model to a new directory."""
    spark = matches.sparkSession
    outcomes = materialize(
        _compute_weighted_outcomes(matches, midnight_epoch_seconds(cutoff))
    )
    _compute_team_forms(outcomes).write.parquet(f"{model_dir}/forms")
    examples = _with_features(
        outcomes, spark.read.schema(_FORM_SCHEMA).parquet(f"{model_dir}/forms")
    )
    # One synthetic win per side between equal teams keeps the fit defined when there is little or no history.
    zero_features = [0.0] * len(_FORM_METRICS)
    synthetic_examples = create_small_table(
        spark,
        [(zero_features, 0.0), (zero_features, 1.0)],
        "features array<double>, label double",
    )
    training = materialize(
        examples.select(synthetic_examples.columns).union(synthetic_examples)
    )
    regression = LogisticRegression(regParam=0.001, tol=1e-4)
    regression.fit(training.withColumn("features", array_to_vector("features"))).save(
        f"{model_dir}/regression"
    )


def forecast_winners(matches: DataFrame, cutoff: date, model_dir: str) -> DataFrame:
    """Return the saved model's win probability ``p_side1`` and the actual outcome per match on or after the cutoff."""
    forms = matches.sparkSession.read.schema(_FORM_SCHEMA).parquet(f"{model_dir}/forms")
    upcoming = distinct_matches(matches).filter(
        F.col("time") >= midnight_epoch_seconds(cutoff)
    )
    zero_weighted = upcoming.withColumns(
        dict.fromkeys(("weight", *_FORM_METRICS), F.lit(0.0))
    )
    features = _with_features(zero_weighted, forms).withColumn(
        "features", array_to_vector("features")
    )
    return (
        LogisticRegressionModel.load(f"{model_dir}/regression")
        .transform(features)
        .select(
            "mid",
            "id1",
            "id2",
            vector_to_array("probability")[1].alias("p_side1"),
            (F.col("winner") == F.col("id1")).alias("side1_won"),
        )
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Return one row with the Brier score (0.25 for a 50/50 forecast) and accuracy over the decided matches."""
    side1_won = F.col("side1_won")
    return forecasts.agg(
        F.count(side1_won).alias("n"),
        F.avg(F.pow(F.col("p_side1") - side1_won.cast("double"), 2)).alias(
            "brier_score"
        ),
        F.avg(((F.col("p_side1") > 0.5) == side1_won).cast("double")).alias("accuracy"),
    )
