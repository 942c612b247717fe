"""Team ratings adjusted for opponent strength. All of them use only matches with a winner.

Matches are aggregated once per team pair. Each iteration then joins those counts to the current ratings, so
neither matches nor teams have to fit on one machine. The joins use sort-merge hints; otherwise Spark would
collect all ratings on the driver for a broadcast several times per iteration.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.analysis.views import decided_meetings
from matchlake.functions.dates import utc_month
from matchlake.operators.graphs import pagerank
from matchlake.operators.joins import skew_join
from matchlake.operators.rows import stack_projections, union_all
from matchlake.sources.scratch import (
    materialize,
    materialize_measured,
    create_small_table,
)

START_RATING = 1500.0
_REMEMBERED_STEPS = 6


def _pairwise_win_counts(matches: DataFrame, *group_cols: Column) -> DataFrame:
    """Count wins per ordered team pair and any ``group_cols``, as ``winner, loser, n``."""
    return (
        decided_meetings(matches)
        .groupBy("winner", "loser", *group_cols)
        .agg(F.count("*").alias("n"))
    )


def _explode_winner_loser(**metrics: tuple[Column | int, Column | int]) -> Column:
    """Build a ``select`` expression that emits a winner row and a loser row, each with its ``id`` and metric values."""
    winner_cols = {name: F.lit(value) for name, (value, _) in metrics.items()}
    loser_cols = {name: F.lit(value) for name, (_, value) in metrics.items()}
    return stack_projections(
        {"id": F.col("winner"), **winner_cols}, {"id": F.col("loser"), **loser_cols}
    )


def _win_loss_records(win_counts: DataFrame) -> DataFrame:
    n = F.col("n")
    outcomes = win_counts.select(_explode_winner_loser(won=(n, 0), lost=(0, n)))
    return outcomes.groupBy("id").agg(
        F.sum("won").alias("won"), F.sum("lost").alias("lost")
    )


def _with_ratings(win_counts: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join both teams' ratings from an ``id, rating`` table as ``of_winner`` and ``of_loser``."""
    ratings = ratings.select("id", "rating").hint("merge")
    for join_key in ("winner", "loser"):
        win_counts = skew_join(
            win_counts, ratings.toDF(join_key, f"of_{join_key}"), join_key, "left"
        )
    return win_counts


def _clip_step(step: Column) -> Column:
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), step))


def _anderson_weights(products: list[float | None]) -> np.ndarray:
    """Compute Anderson acceleration weights, which sum to 1 and minimize the norm of the combined recent steps.

    ``products`` holds the steps' pairwise inner products. History is ignored if the step norm has more than doubled.
    """
    gram = np.zeros((_REMEMBERED_STEPS, _REMEMBERED_STEPS))
    gram[np.triu_indices(_REMEMBERED_STEPS)] = [product or 0 for product in products]
    gram += np.triu(gram, 1).T
    depth = 1 if gram[0, 0] > 4 * gram[1, 1] else np.count_nonzero(gram.diagonal())
    scale = gram.diagonal()[:depth] ** -0.5
    weights = scale * np.linalg.solve(
        gram[:depth, :depth] * np.outer(scale, scale) + 1e-12 * np.eye(depth), scale
    )
    return weights / weights.sum()


def bradley_terry(
    win_counts: DataFrame,
    prior_wins: float = 5,
    tolerance: float = 0.008,
    max_iterations: int = 2_000,
) -> DataFrame:
    """Fit ``id, strength`` from ``winner, loser, n``, such that strength s beats u with probability s / (s + u).

    Each team is also given ``prior_wins`` wins and as many losses against an opponent of strength 1, which makes
    the solution unique. All log strengths are updated in parallel using Newton steps with Anderson acceleration.
    The error in any log strength is bounded by the largest absolute ratio of gradient (actual minus expected wins)
    to prior curvature, and iteration stops when that bound is within ``tolerance``.
    """
    n, rating = F.col("n"), F.col("rating")
    loss_prob = 1 / (1 + F.exp(F.col("of_winner") - F.col("of_loser")))
    variance = n * loss_prob * (1 - loss_prob)
    derivatives = _explode_winner_loser(
        surplus=(n * loss_prob, -n * loss_prob), slope=(variance, variance)
    )

    prior_win_prob = 1 / (1 + F.exp(-rating))
    prior_curvature = 2 * prior_wins * prior_win_prob * (1 - prior_win_prob)
    gradient = F.col("surplus") + prior_wins * (1 - 2 * prior_win_prob)
    curvature = F.col("slope") + prior_curvature
    step = _clip_step(gradient / curvature)
    history = {
        "steps": F.array_prepend("steps", step),
        "goals": F.array_prepend("goals", rating + step),
    }
    step_pairs = combinations_with_replacement(
        [F.get("steps", lag) for lag in range(_REMEMBERED_STEPS)], 2
    )
    metrics = {
        "error": F.max(F.abs(gradient / prior_curvature)),
        "products": F.array(
            *(F.sum(curvature * step_i * step_j) for step_i, step_j in step_pairs)
        ),
    }

    empty_array = F.array().cast("array<double>")
    state = _win_loss_records(win_counts).select(
        "id",
        F.lit(0.0).alias("rating"),
        empty_array.alias("steps"),
        empty_array.alias("goals"),
    )
    for _ in range(max_iterations):
        sums = (
            _with_ratings(win_counts, state)
            .select(derivatives)
            .groupBy("id")
            .sum()
            .toDF("id", "surplus", "slope")
        )
        state, observed = materialize_measured(
            sums.join(state.hint("merge"), "id").withColumns(history), **metrics
        )
        if (observed["error"] or 0) <= tolerance:
            return state.select("id", F.exp(rating).alias("strength"))
        weights = _anderson_weights(observed["products"]).tolist()
        newton_estimate = F.get("goals", 0)
        anderson_estimate = F.expr(
            " + ".join(
                f"goals[{lag}] * {weight:.17e}" for lag, weight in enumerate(weights)
            )
        )
        history_size = min(len(weights), _REMEMBERED_STEPS - 1)
        state = state.select(
            "id",
            (newton_estimate + _clip_step(anderson_estimate - newton_estimate)).alias(
                "rating"
            ),
            *(F.slice(name, 1, history_size).alias(name) for name in history),
        )
    raise RuntimeError(
        f"the strengths did not settle within {max_iterations} iterations"
    )


def team_strengths(matches: DataFrame) -> DataFrame:
    """Compute each team's record and Bradley-Terry ``strength``."""
    win_counts = materialize(_pairwise_win_counts(matches))
    rated = _win_loss_records(win_counts).join(
        bradley_terry(win_counts).hint("merge"), "id"
    )
    return rated.select(
        "id", (F.col("won") + F.col("lost")).alias("played"), "won", "strength"
    )


def team_prestige(matches: DataFrame) -> DataFrame:
    """Compute each team's record and ``prestige``: its PageRank in a graph with edges from losers to winners."""
    win_counts = materialize(_pairwise_win_counts(matches))
    ranks = pagerank(
        win_counts.select("loser", "winner", "n").toDF("source", "target", "weight")
    )
    return _win_loss_records(win_counts).join(ranks.toDF("id", "prestige"), "id")


def monthly_team_ratings(
    matches: DataFrame, k_factor: float = 32, full_weight_meetings: int = 10
) -> DataFrame:
    """Compute each team's Elo ``rating`` at the end of every month in which it played.

    All matches in a month use the start-of-month ratings, so each month is one parallel update. The rating change
    is scaled down for teams with more than ``full_weight_meetings`` matches in the month.
    """
    monthly_wins = _pairwise_win_counts(
        matches, utc_month(F.col("time")).alias("month")
    ).sortWithinPartitions("month")
    win_counts, observed = materialize_measured(
        monthly_wins, months=F.collect_set("month")
    )

    n, played = F.col("n"), F.sum("played")
    rating_diff = F.coalesce("of_winner", F.lit(START_RATING)) - F.coalesce(
        "of_loser", F.lit(START_RATING)
    )
    residual = n / (1 + F.pow(F.lit(10), rating_diff / 400))
    outcomes = _explode_winner_loser(
        played=(n, n), won=(n, 0), surplus=(residual, -residual)
    )
    rating_change = (
        k_factor * F.sum("surplus") * F.least(F.lit(1), full_weight_meetings / played)
    )
    monthly_aggs = [
        played.alias("played"),
        F.sum("won").alias("won"),
        (
            F.coalesce(F.max("rating"), F.lit(START_RATING))
            + F.coalesce(rating_change, F.lit(0))
        ).alias("rating"),
    ]

    states = [
        create_small_table(
            matches.sparkSession,
            [],
            "id string, month date, played long, won long, rating double",
        )
    ]
    for month in sorted(observed["months"]):
        ratings = states[-1].select("id", "rating")
        games = _with_ratings(
            win_counts.filter(F.col("month") == month), ratings
        ).select(outcomes)
        state = materialize(
            union_all([games, ratings]).groupBy("id").agg(*monthly_aggs)
        )
        states.append(state.withColumn("month", F.lit(month)))
    return union_all(states).dropna(subset="played")
