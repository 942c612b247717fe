"""Linear regression models of the relationships between scoreboard metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.analysis.filters import map_rows
from matchlake.analysis.views import scoreboard_lines
from matchlake.functions.dates import midnight_epoch_seconds
from matchlake.functions.scores import parse_score
from matchlake.operators.regression import fit_least_squares
from matchlake.sources.scratch import create_small_table

_RATES = ("kills_per_round", "deaths_per_round")


def _lines_with_rates(matches: DataFrame, *fields: str) -> DataFrame:
    """Return scoreboard lines with per-round kill and death rates, where kills, deaths and ``rounds`` are known."""
    rounds = parse_score(F.col("t1")).cast("long") + parse_score(F.col("t2"))
    played_maps = (
        map_rows(matches).withColumn("rounds", rounds).filter(F.col("rounds") > 0)
    )
    lines = scoreboard_lines(
        played_maps, fields, "mid", "map", "time", "rounds", required=["k", "d"]
    )
    return lines.withColumns(
        {
            rate_col: F.try_divide(count_col, "rounds")
            for rate_col, count_col in zip(_RATES, ("k", "d"))
        }
    )


def rating_formula(matches: DataFrame) -> DataFrame:
    """Fit the site's rating by least squares and return the ``coefficient`` of each ``term``.

    The result is empty unless the fit has a unique solution.
    """
    fit = fit_least_squares(
        _lines_with_rates(matches, "adr", "kast", "rating"),
        [*_RATES, "adr", "kast"],
        "rating",
    )
    terms = (
        {"intercept": fit.intercept, **fit.coefficients} if fit and fit.unique else {}
    )
    rows = [(term, coefficient, fit.n, fit.rmse) for term, coefficient in terms.items()]
    return create_small_table(
        matches.sparkSession,
        rows,
        "term string, coefficient double, n long, rmse double",
    )


def estimate_adr(matches: DataFrame, cutoff: date) -> DataFrame:
    """Return the observed ``adr`` and a separate ``adr_estimate`` for each scoreboard line with kills and deaths.

    The estimate is a linear regression on kill and death rates, trained only on matches before the cutoff. It is
    null if there is no training data.
    """
    fit = fit_least_squares(
        _lines_with_rates(
            matches.filter(F.col("time") < midnight_epoch_seconds(cutoff)), "adr"
        ),
        _RATES,
        "adr",
    )
    estimate = (
        F.greatest(fit.predict(), F.lit(0.0)) if fit else F.lit(None).cast("double")
    )
    lines = _lines_with_rates(matches, "pid", "adr")
    return lines.select(
        "mid",
        "map",
        "time",
        "pid",
        "k",
        "d",
        "rounds",
        "adr",
        estimate.alias("adr_estimate"),
    )


def adr_error(estimates: DataFrame, cutoff: date) -> DataFrame:
    """Evaluate the ADR estimates on matches on or after the cutoff.

    Return one row with the ``rmse`` over the ``n`` observed values, and those values' standard deviation.
    """
    holdout = estimates.filter(F.col("time") >= midnight_epoch_seconds(cutoff))
    return holdout.agg(
        F.count("adr").alias("n"),
        F.sqrt(F.avg(F.pow(F.col("adr_estimate") - F.col("adr"), 2))).alias("rmse"),
        F.stddev_pop("adr").alias("adr_std"),
    )
