"""Queries that train models on historical matches. Prediction queries also store and log evaluation metrics."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchlake.models import profiles, scoreboards, vetoes, winners
from matchlake.queries.inputs import FORECAST_CUTOFF, output_store, table
from matchlake.sources.store import Store

log = logging.getLogger(__name__)


def _store_with_summary(
    store: Store,
    name: str,
    rows: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write a table and its ``<name>_summary`` in one transaction, log the summary, and return the stored rows."""
    with store.transaction():
        store.replace(name, rows)
        store.replace(f"{name}_summary", summarize(store.read(name)))
    log.info(
        "%s: %s",
        name,
        [row.asDict() for row in store.read(f"{name}_summary").collect()],
    )
    return store.read(name)


def predict_match_winner(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FORECAST_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Train on matches before the cutoff, save the model, and predict the winners of later matches."""
    store = output_store(spark, out_dir)
    matches = table(spark, data_dir, "match_details")
    model_path = store.new_folder("winner_model")
    winners.train_winner_model(matches, cutoff, model_path)
    store.set_note("winner_model", model_path)
    return _store_with_summary(
        store,
        "winner_forecasts",
        winners.forecast_winners(matches, cutoff, model_path),
        winners.forecast_error,
    )


def predict_first_removal(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FORECAST_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Use veto history before the cutoff to predict the map each team removes first in later matches."""
    forecasts = vetoes.forecast_first_removals(
        table(spark, data_dir, "match_details"), cutoff
    )
    return _store_with_summary(
        output_store(spark, out_dir),
        "removal_forecasts",
        forecasts,
        vetoes.removal_accuracy,
    )


def impute_missing_adr(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FORECAST_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate average damage per round (ADR) for every scoreboard row, training on pre-cutoff rows that have it."""
    estimates = scoreboards.estimate_adr(
        table(spark, data_dir, "match_details"), cutoff
    )
    return _store_with_summary(
        output_store(spark, out_dir),
        "adr_estimates",
        estimates,
        lambda df: scoreboards.adr_error(df, cutoff),
    )


def fit_rating_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the site's player rating as a function of kills, deaths, damage and KAST."""
    return scoreboards.rating_formula(table(spark, data_dir, "match_details"))


def player_style_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster players into four playing styles, and store each cluster's mean profile."""
    players = profiles.player_styles(table(spark, data_dir, "match_details"))
    return _store_with_summary(
        output_store(spark, out_dir), "player_styles", players, profiles.style_profiles
    )


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's five nearest neighbours by performance statistics."""
    return profiles.similar_players(table(spark, data_dir, "match_details"))
