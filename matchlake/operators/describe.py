"""Per-group summary statistics: count, mean, standard deviation, range and exact quartiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUANTILES = {"min": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max": 1.0}


def _summary_statistics(metric: str) -> Column:
    value = F.col(metric).cast("double")
    quantiles = F.percentile(value, list(QUANTILES.values()))
    stats = {"n": F.count(value), "mean": F.avg(value), "std": F.stddev_samp(value)}
    stats |= {name: quantiles[index] for index, name in enumerate(QUANTILES)}
    return F.struct(*(stat.alias(name) for name, stat in stats.items())).alias(metric)


def describe(df: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Return ``n, mean, std, min, q1, median, q3, max`` of the non-null values, with one row per group and ``metric``.

    ``std`` is the sample standard deviation. Rows with a null key are dropped. This takes one scan and one shuffle:
    each task counts value frequencies per group, and only those partial aggregates are merged. A group's cost is thus
    bounded by its number of distinct values, which is a few thousand for metrics with one or two decimal places.
    """
    summary = (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*map(_summary_statistics, metrics))
    )
    return summary.unpivot(list(keys), list(metrics), "metric", "figures").select(
        *keys, "metric", "figures.*"
    )
