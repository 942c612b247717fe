"""Exact set similarity join that avoids comparing every pair of sets with a common item."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.joins import skew_join, tiled_join
from matchlake.operators.sequences import add_row_number
from matchlake.sources.scratch import materialize


def _ceil_with_tolerance(value: Column) -> Column:
    """Round up to an integer, subtracting a small tolerance first to absorb floating-point error."""
    return F.ceil(value - 1e-9)


def _generate_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs using prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008).

    With each set's items sorted by ascending frequency, similar sets must share an item in their prefixes.
    Very frequent items sort last, so they do not produce candidates that have little else in common.
    """
    sizes = members.groupBy("set").agg(F.count("*").alias("size"))
    frequencies = (
        members.groupBy("item")
        .agg(F.count("*").alias("frequency"))
        .filter(F.col("frequency") > 1)
    )
    shared_items = skew_join(skew_join(members, frequencies, "item"), sizes, "set")
    # ``rest`` counts this item and the more frequent ones: the maximum overlap if a pair shares no rarer item.
    ordered = add_row_number(
        shared_items, ["set"], [F.desc("frequency"), F.desc("item")], "rest"
    )
    in_prefix = F.col("rest") >= _ceil_with_tolerance(threshold * F.col("size"))
    prefixes = materialize(
        ordered.filter(in_prefix).select("item", "set", "size", "rest")
    )

    min_overlap_ratio = threshold / (1 + threshold)
    small_prefixes = prefixes.filter(
        F.col("rest") >= _ceil_with_tolerance(min_overlap_ratio * 2 * F.col("size"))
    )
    pairs = tiled_join(
        small_prefixes.toDF("item", "small", "small_size", "small_rest"),
        prefixes.toDF("item", "large", "large_size", "large_rest"),
        ["item"],
    )
    is_ordered = (F.col("small_size") < F.col("large_size")) | (
        (F.col("small_size") == F.col("large_size")) & (F.col("small") < F.col("large"))
    )
    total_size = F.col("small_size") + F.col("large_size")
    is_candidate = F.least("small_rest", "large_rest") >= _ceil_with_tolerance(
        min_overlap_ratio * total_size
    )
    return (
        pairs.filter(is_ordered & is_candidate)
        .select("small", "large", total_size.alias("both_sizes"))
        .distinct()
    )


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Find all pairs of sets in ``set, item`` rows whose Jaccard similarity is at least a positive ``threshold``.

    Returns ``a`` and ``b`` (with ``a < b``), the number of ``shared`` items, and the ``similarity``.
    """
    members = materialize(members.select("set", "item").distinct())
    small_items = skew_join(
        _generate_candidate_pairs(members, threshold),
        members.toDF("small", "item"),
        "small",
    )
    intersection = skew_join(
        small_items, members.toDF("large", "item"), ["large", "item"], "semi"
    )
    n_shared = F.count("*")
    return (
        intersection.groupBy(
            F.least("small", "large").alias("a"),
            F.greatest("small", "large").alias("b"),
        )
        .agg(
            n_shared.alias("shared"),
            (n_shared / (F.max("both_sizes") - n_shared)).alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )
