"""Compute subtree sums over a forest using centroid decomposition.

Propagating sums from children to parents takes one iteration per level. Instead, each tree is treated as a *component*
and split at its *centroid*, the deepest node whose subtree holds more than half of the component's load. That subtree's
total is added to every node on the path from the centroid to the component's root. Removing the centroid leaves
components with at most half the load, which are split in the same way. The number of iterations is therefore
logarithmic in the load, regardless of the forest's shape.

Components too large for one task are split with DataFrame operations. The rest are fully decomposed within a task.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.arrays import as_numpy
from matchlake.llm.columns import materialize_step
from matchlake.operators.joins import skew_join, anti_join
from matchlake.operators.rows import union_all

TASK_NODES = 200_000


def _find_roots(parents: np.ndarray) -> np.ndarray:
    """Return the root of each node's component. A root is its own parent."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def descendant_sums(
    parents: np.ndarray, loads: np.ndarray, amounts: np.ndarray
) -> np.ndarray:
    """Sum ``amounts`` over each node's descendants, excluding the node itself. A root is its own parent."""
    sums = np.zeros_like(amounts)
    nodes = np.arange(len(parents))
    while len(nodes):
        indices = np.arange(len(nodes))
        roots = _find_roots(parents)
        on_path = 2 * loads > loads[roots]
        is_centroid = on_path.copy()
        is_centroid[parents[on_path & (parents != indices)]] = False

        in_subtree = is_centroid[_find_roots(np.where(is_centroid, indices, parents))]
        totals = np.zeros_like(amounts[nodes])
        centroid_loads = np.zeros_like(loads)
        np.add.at(totals, roots[in_subtree], amounts[nodes[in_subtree]])
        centroid_loads[roots[is_centroid]] = loads[is_centroid]
        sums[nodes[on_path]] += totals[roots[on_path]]

        keep = ~is_centroid
        parents = (np.cumsum(keep) - 1)[
            np.where(is_centroid[parents], indices, parents)
        ]
        nodes = nodes[keep]
        parents = parents[keep]
        loads = (loads - on_path * centroid_loads[roots])[keep]
    return sums - amounts


def _split(
    nodes: DataFrame, crowded: DataFrame, paths: DataFrame, amounts: Sequence[str]
) -> DataFrame:
    """Split each oversized component in ``crowded`` once at its centroid and return the updated nodes."""
    depth = F.col("depth")
    centroid_depth = F.col("centroid.depth")
    on_path = 2 * F.col("load") > F.col("whole_load")
    heavy_nodes = (
        skew_join(nodes, crowded, "top").filter(on_path).groupBy("top", "whole_load")
    )
    centroids = heavy_nodes.agg(
        F.max_by(F.struct("node", "depth", "load"), depth).alias("centroid")
    )

    # A node descends from the centroid if its ancestor at the centroid's depth + 1 is a child of the centroid.
    branches = paths.select("path", depth - 1, "parent", "node").toDF(
        "path", "level", "fork", "branch"
    )
    labeled = skew_join(nodes, centroids, "top").withColumn("level", centroid_depth)
    labeled = skew_join(labeled, branches, ["path", "level"], "left")
    is_centroid = F.col("node") == F.col("centroid.node")
    is_descendant = (depth > centroid_depth) & (F.col("fork") == F.col("centroid.node"))
    new_root = F.when(is_centroid, F.col("node")).when(is_descendant, F.col("branch"))
    labeled = materialize_step(
        labeled.withColumn("new_top", new_root).drop("level", "fork", "branch")
    )

    centroid_subtrees = labeled.filter(F.isnotnull("new_top")).groupBy("top")
    totals = centroid_subtrees.agg(
        *(F.sum(name).alias(f"{name}_cut") for name in amounts)
    )
    updates = {
        "top": F.coalesce("new_top", "top"),
        "load": F.col("load")
        - F.when(on_path & ~is_centroid, F.col("centroid.load")).otherwise(0),
    }
    for name in amounts:
        total = F.col(f"{name}_cut")
        increment = (
            F.when(is_centroid, total - F.col(name)).when(on_path, total).otherwise(0)
        )
        updates[f"{name}_sum"] = F.col(f"{name}_sum") + increment
    return materialize_step(
        skew_join(labeled, totals, "top").withColumns(updates).select(nodes.columns)
    )


def subtree_sums(
    forest: DataFrame,
    paths: DataFrame,
    amounts: Sequence[str],
    task_nodes: int = TASK_NODES,
) -> DataFrame:
    """Replace each ``amounts`` column with its sum over the node's subtree, and drop ``top`` and ``load``.

    Each ``forest`` row has a ``node``, its ``parent``, its ``depth`` and its tree's root (``top``). ``load`` can be any
    integer greater than the sum of the children's loads. ``path`` identifies a downward path through the node, and
    ``paths`` lists ``path, depth, node, parent`` along all such paths. Both DataFrames are read multiple times.
    """
    output_schema = forest.drop("top", "load").schema

    def sum_components(components: pa.Table) -> pa.Table:
        is_root = as_numpy(pc.equal(components["node"], components["top"]))
        parents = as_numpy(
            pc.index_in(components["parent"], components["node"]).fill_null(0)
        )
        values = np.column_stack([as_numpy(components[name]) for name in amounts])
        sums = descendant_sums(
            np.where(is_root, np.arange(len(values)), parents),
            as_numpy(components["load"]),
            values,
        )
        totals = {
            name: as_numpy(components[f"{name}_sum"]) + column
            for name, column in zip(amounts, sums.T)
        }
        return pa.table(
            {name: totals.get(name, components[name]) for name in output_schema.names}
        )

    nodes = forest.withColumns({f"{name}_sum": F.col(name) for name in amounts})
    small_dfs = []
    while True:
        sizes = nodes.groupBy("top").agg(
            F.count("*").alias("size"), F.max("load").alias("whole_load")
        )
        oversized = materialize_step(
            sizes.filter(F.col("size") > task_nodes).drop("size")
        )
        if oversized.isEmpty():
            break
        small_dfs.append(anti_join(nodes, oversized, "top"))
        nodes = _split(nodes, oversized, paths, amounts)
    task = F.pmod(F.xxhash64("top"), F.lit(forest.count() // task_nodes + 1))
    return (
        union_all([*small_dfs, nodes])
        .withColumn("task", task)
        .groupBy("task")
        .applyInArrow(sum_components, output_schema)
    )
