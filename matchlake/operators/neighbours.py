"""Exact k-nearest-neighbour search for low-dimensional points.

The space is recursively partitioned into cells with roughly equal point counts. Each point first searches its
own cell to get an upper bound on its neighbour distances, then searches only the other cells within that radius.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from matchlake.operators.rows import place
from matchlake.sources.scratch import materialize, materialize_measured

POINTS_PER_CELL = 1_000
_MAX_SLICES = 8
_MAX_BROADCAST_CELLS = 100_000
_QUERY_BATCH_SIZE = 1_000
# Maximum coordinate offset applied during cell assignment, so that even identical points spread across cells.
_JITTER = 1e-9


def _compute_splits(points: DataFrame, dimensions: int, n_slices: int) -> DataFrame:
    """Return each cell's highest-variance ``axis`` and the quantile ``cuts`` that split its points evenly."""
    quantiles = [i / n_slices for i in range(1, n_slices)]
    splits = []
    for axis in range(dimensions):
        coordinate = F.get("point", axis) + F.col("jitter")
        cuts = F.percentile_approx(coordinate, quantiles)
        splits.append(
            F.struct(
                F.var_pop(coordinate).alias("variance"),
                F.lit(axis).alias("axis"),
                cuts.alias("cuts"),
            )
        )
    best_splits = points.groupBy("cell").agg(
        F.array_max(F.array(*splits)).alias("widest")
    )
    return materialize(best_splits.select("cell", "widest.axis", "widest.cuts"))


def _assign_child_cells(
    points: DataFrame, splits: DataFrame, radius: Column
) -> DataFrame:
    """Assign each point to every child of its current cell that lies within ``radius``."""
    coordinate = F.get("point", F.col("axis")) + F.col("jitter")

    def get_child_cell(position: Column) -> Column:
        return F.col("cell") * _MAX_SLICES + F.array_size(
            F.filter("cuts", lambda cut: cut < position)
        )

    child_cells = F.sequence(
        get_child_cell(coordinate - radius), get_child_cell(coordinate + radius)
    )
    return (
        points.join(splits, "cell")
        .withColumn("cell", F.explode(child_cells))
        .drop("axis", "cuts")
    )


def _search_cell(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return each query point's ``k`` nearest candidates in one cell, including itself if it is in that cell."""
    results = [
        pa.table(
            {
                "id": queries["id"][:0],
                "other": candidates["id"][:0],
                "distance": np.empty(0),
            }
        )
    ]
    candidate_coords = np.array(candidates["point"].to_pylist())
    k = min(k, len(candidate_coords))
    for batch in queries.to_batches(_QUERY_BATCH_SIZE) if k else []:
        query_coords = np.array(batch["point"].to_pylist())
        sq_dists = sum(
            np.subtract.outer(q, c) ** 2
            for q, c in zip(query_coords.T, candidate_coords.T)
        )
        query_idx = np.repeat(np.arange(len(query_coords)), k)
        knn_idx = np.argpartition(sq_dists, k - 1, axis=1)[:, :k].ravel()
        columns = [
            batch["id"].take(query_idx),
            candidates["id"].take(knn_idx),
            np.sqrt(sq_dists[query_idx, knn_idx]),
        ]
        results.append(pa.table(columns, schema=results[0].schema))
    return pa.concat_tables(results)


def _search(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return ``id, other, distance`` for at least the ``k`` nearest other points in each query point's cell."""

    def group_by_cell(points: DataFrame) -> GroupedData:
        # Both sides may come from the same DataFrame, so re-alias the columns to avoid ambiguous references.
        return (
            points.select("cell", "id", "point")
            .toDF("cell", "id", "point")
            .groupBy("cell")
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search_cell(k + 1, left, right)

    cells = group_by_cell(queries).cogroup(group_by_cell(candidates))
    neighbours = cells.applyInArrow(search, "id string, other string, distance double")
    return neighbours.filter(F.col("id") != F.col("other"))


def nearest_neighbours(
    points: DataFrame, k: int, points_per_cell: int = POINTS_PER_CELL
) -> DataFrame:
    """Return ``id, rank, other, distance`` for each point's ``k`` nearest other points by Euclidean distance.

    ``id`` must be a unique string, and ``point`` an array of standardised coordinates.
    """
    jitter = F.xxhash64("id") / 2.0**63 * _JITTER
    initial = points.select(
        "id", "point", jitter.alias("jitter"), F.lit(0).cast("long").alias("cell")
    )
    initial, metrics = materialize_measured(
        initial, points=F.count("*"), dimensions=F.max(F.array_size("point"))
    )

    levels, assigned, n_cells = [], initial, 1
    while n_cells * points_per_cell < metrics["points"]:
        n_slices = min(
            _MAX_SLICES, math.ceil(metrics["points"] / (n_cells * points_per_cell))
        )
        splits = _compute_splits(assigned, metrics["dimensions"], n_slices)
        levels.append(
            F.broadcast(splits) if n_cells <= _MAX_BROADCAST_CELLS else splits
        )
        assigned = materialize(_assign_child_cells(assigned, levels[-1], F.lit(0.0)))
        n_cells *= n_slices

    same_cell_pairs = materialize(_search(assigned, assigned, k))
    bounds = same_cell_pairs.groupBy("id").agg(
        F.when(F.count("*") >= k, F.max("distance")).alias("reach")
    )
    queries = (
        initial.join(assigned.select("id", F.col("cell").alias("home")), "id")
        .join(bounds, "id", "left")
        .fillna({"reach": math.inf})
        .filter(F.col("reach") > 0)
    )
    for splits in levels:
        queries = _assign_child_cells(queries, splits, F.col("reach") + 2 * _JITTER)
    cross_cell_pairs = _search(
        queries.filter(F.col("cell") != F.col("home")), assigned, k
    )
    ranked = same_cell_pairs.unionByName(cross_cell_pairs).withColumn(
        "rank", place(["id"], "distance", "other")
    )
    return ranked.filter(F.col("rank") <= k).select("id", "rank", "other", "distance")
