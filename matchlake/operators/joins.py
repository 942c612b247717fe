"""Equi-joins that handle skewed join keys.

None of them forces a broadcast. Spark broadcasts a side whose measured size is below
``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles and splits oversized partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 1000
_PARTITION_COUNT_UPPER_BOUND = 1 << 24


def _clear_output_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner without changing partitions or moving data."""
    return rows.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split a hot key in ``rows`` across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and the next operator does
    not rely on the join's partitioning. An aggregation on the join key, before or after, silently disables
    this optimization, and nearly every lookup in this project has one.
    """
    return _clear_output_partitioning(
        _clear_output_partitioning(rows).join(
            _clear_output_partitioning(other), on, how
        )
    )


def repartition_without_coalescing(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out, as AQE would otherwise coalesce by input size."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: list[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join by salting both sides. Each side is read twice.

    Spark splits a join by input size, which may be small even when one key's output is huge. This splits each key's
    row pairs into tiles of about ``tile_rows`` rows per side and distributes the tiles across tasks.
    """
    tile_counts = [
        side.groupBy(on).agg(F.ceil(F.count("*") / tile_rows)) for side in (left, right)
    ]
    grid_sizes = (
        tile_counts[0].toDF(*on, "_rows").join(tile_counts[1].toDF(*on, "_columns"), on)
    )

    def add_salts(side: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        salted = skew_join(side, grid_sizes, on).select(
            *side.columns,
            F.pmod(F.xxhash64(*side.columns), f"{hash_col}s").alias(hash_col),
            F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)).alias(
                replica_col
            ),
        )
        return repartition_without_coalescing(salted, *on, "_row", "_column")

    joined = add_salts(left, "_row", "_column").join(
        add_salts(right, "_column", "_row"), [*on, "_row", "_column"]
    )
    return joined.drop("_row", "_column")


def semi_join(rows: DataFrame, other: DataFrame, on: str | list[str]) -> DataFrame:
    """Return rows whose join key exists in ``other``. Either side may contain any number of duplicate keys."""
    return skew_join(rows, other.select(on).distinct(), on, "semi").select(rows.columns)


def anti_join(rows: DataFrame, other: DataFrame, on: str | list[str]) -> DataFrame:
    """Return rows whose join key does not exist in ``other``, including rows with a null key."""
    return skew_join(rows, other.select(on).distinct(), on, "anti").select(rows.columns)
