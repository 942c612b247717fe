"""Skew-resistant window computations that split each key's ordered rows across tasks.

A window partitioned by team sorts all of a high-volume team's rows in a single task. These functions instead
sort rows globally and split them into chunks of bounded size. Windows run within each chunk, and the
carry-over between chunks is computed from one summary row per key and chunk.

Keys must not be null, and ``order`` must break ties between any two distinct rows with the same key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchlake.sources.scratch import materialize

CHUNK_ROWS = 250_000


def add_sequence_id(
    df: DataFrame, order: Sequence[str | Column], name: str
) -> DataFrame:
    """Add a non-negative ID that increases monotonically with the sort order but is not consecutive."""
    return materialize(
        df.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )


def _assign_chunks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], chunk_rows: int
) -> DataFrame:
    return add_sequence_id(df, [*keys, *order], "_seq").withColumn(
        "_chunk", F.expr(f"_seq div {chunk_rows}")
    )


def _chunk_windows(keys: Sequence[str]) -> tuple[WindowSpec, WindowSpec]:
    """Return two window specs: one over a key's rows within a chunk, and one over its chunk summaries."""
    return Window.partitionBy(*keys, "_chunk").orderBy("_seq"), Window.partitionBy(
        *keys
    ).orderBy("_chunk")


def _cumulative_sum(column: Column | str, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _add_carry(
    local: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    carry: Mapping[str, Column],
) -> DataFrame:
    """Add the carry-over from each key's preceding chunks to its chunk-local running totals."""
    offsets = summaries.select(
        *keys, "_chunk", F.array(*carry.values()).alias("_carry")
    )
    # Only a chunk's first key can continue from an earlier chunk, so this leaves at most one row per chunk.
    offsets = offsets.filter(F.exists("_carry", lambda offset: offset != 0))
    totals = {
        name: F.col(name) + F.coalesce(F.get("_carry", index), F.lit(0))
        for index, name in enumerate(carry)
    }
    return (
        local.join(offsets, [*keys, "_chunk"], "left")
        .withColumns(totals)
        .drop("_seq", "_chunk", "_carry")
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    amounts: Mapping[str, Column],
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add a per-key running total, including the current row, for each named non-null expression in ``amounts``."""
    row_window, chunk_window = _chunk_windows(keys)
    chunks = _assign_chunks(df, keys, order, chunk_rows)
    local = chunks.withColumns(
        {name: _cumulative_sum(amount, row_window) for name, amount in amounts.items()}
    )
    summaries = chunks.groupBy(*keys, "_chunk").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    return _add_carry(
        local,
        summaries,
        keys,
        {name: _cumulative_sum(name, chunk_window) - F.col(name) for name in amounts},
    )


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    name: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add a 1-based row number within each key."""
    return running_totals(df, keys, order, {name: F.lit(1)}, chunk_rows)


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value_cols: Sequence[str],
    name: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add a 1-based run number per key. A run is consecutive rows with equal ``value_cols`` (null-safe)."""
    row_window, chunk_window = _chunk_windows(keys)
    value = F.struct(*value_cols)
    is_new_run = ~value.eqNullSafe(F.lag(value).over(row_window))
    local = _assign_chunks(df, keys, order, chunk_rows).withColumn(
        name, _cumulative_sum(is_new_run.cast("long"), row_window)
    )
    summaries = local.groupBy(*keys, "_chunk").agg(
        F.min_by(value, "_seq").alias("_first"),
        F.max_by(value, "_seq").alias("_last"),
        F.max(name).alias("_runs"),
    )
    continues_run = (
        F.col("_first").eqNullSafe(F.lag("_last").over(chunk_window)).cast("long")
    )
    return _add_carry(
        local,
        summaries,
        keys,
        {
            name: _cumulative_sum(F.col("_runs") - continues_run, chunk_window)
            - F.col("_runs")
        },
    )


def add_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    aggregates: Mapping[str, tuple[Column, int]],
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add rolling aggregates over the rows preceding each row, given as name -> (aggregate, number of rows).

    ``position`` must number each key's rows without gaps. Lookback rows are replicated across chunk boundaries.
    """
    lookback = max(length for _, length in aggregates.values())
    chunk_id = F.expr(f"{position} div {chunk_rows}")
    expanded = df.withColumn(
        "_chunk",
        F.explode(
            F.sequence(chunk_id, F.expr(f"({position} + {lookback}) div {chunk_rows}"))
        ),
    )
    window = Window.partitionBy(*keys, "_chunk").orderBy(position)
    columns = {
        name: aggregate.over(window.rowsBetween(-length, -1))
        for name, (aggregate, length) in aggregates.items()
    }
    return (
        expanded.withColumns(columns).filter(F.col("_chunk") == chunk_id).drop("_chunk")
    )


def totals_since(
    events: DataFrame, queries: DataFrame, keys: Sequence[str], day_col: str
) -> DataFrame:
    """For each distinct key and day in ``queries``, sum the other columns of ``events`` from that day onward.

    Joining every query to its key's events would be quadratic for a key with many events and many queries.
    Instead, both are aggregated to one row per key and day, so the number of days bounds each key's window.
    """
    amount_cols = [name for name in events.columns if name not in (*keys, day_col)]
    daily_totals = (
        events.unionByName(
            queries.select(*keys, day_col, F.lit(True).alias("_asked")),
            allowMissingColumns=True,
        )
        .groupBy(*keys, day_col)
        .agg(
            F.max("_asked").alias("_asked"),
            *(F.sum(name).alias(name) for name in amount_cols),
        )
    )
    desc_window = Window.partitionBy(*keys).orderBy(F.desc(day_col))
    sums = {
        name: F.coalesce(_cumulative_sum(name, desc_window), F.lit(0))
        for name in amount_cols
    }
    return daily_totals.withColumns(sums).filter("_asked").drop("_asked")
