"""Helpers for deduplicating, unioning and ranking rows."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], agg_fn: Callable
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*value_cols), F.struct(*order)).alias("_chosen")
    )
    return deduplicated.select(*keys, "_chosen.*").select(df.columns)


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Keep the last row per key; nulls sort first. Each task shuffles only one row per key, even for hot keys."""
    return _deduplicate_by_key(df, keys, order, F.max_by)


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row per key, with the same null ordering and skew handling as ``keep_last``."""
    return _deduplicate_by_key(df, keys, order, F.min_by)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stack_projections(*projections: Mapping[str, Column]) -> Column:
    """Return a ``select`` expression that emits one row per projection, unioning them in a single scan."""
    structs = [
        F.struct(*(value.alias(name) for name, value in projection.items()))
        for projection in projections
    ]
    return F.inline(F.array(*structs))


def evaluate_once(*columns: Column | str) -> Column:
    """Wrap expensive columns in a single-row generator so that ``select`` evaluates them only once.

    Catalyst inlines a plain projection's expressions into every downstream filter and re-evaluates them there.
    """
    return F.inline(F.array(F.struct(*columns)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), body)[0]


def place(partition_cols: Sequence[str], *order: Column | str) -> Column:
    """Return the 1-based row number within each group. Use only for small groups or top-N filtering."""
    return F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))
