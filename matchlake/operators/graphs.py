"""Graph algorithms implemented as iterative joins and aggregations.

Nodes and edges stay distributed throughout. Each iteration's state is materialized to shared storage, and
only one or two metrics are returned to the driver to check for convergence.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.joins import skew_join
from matchlake.operators.rows import union_all
from matchlake.sources.scratch import materialize, materialize_measured

LINKS_PER_SALT = 100_000
_CHECKPOINT_INTERVAL = 12


def merge_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge edges ``a, b`` into a copy of the local union-find array; return each node's smallest connected node."""
    parent = parent.copy()
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hash node in its component, using only the edges in the same batch."""
    for edges in filter(len, batches):
        nodes = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
        hashes = np.empty(len(nodes.dictionary), np.int64)
        hashes[nodes.indices] = np.concatenate([edges["hash_a"], edges["hash_b"]])
        hash_order = np.argsort(hashes)
        a, b = np.split(np.argsort(hash_order)[nodes.indices], 2)
        roots = hash_order[merge_sets(np.arange(len(hashes)), a, b)]
        yield pa.record_batch(
            {
                "node": nodes.dictionary.take(hash_order),
                "into": nodes.dictionary.take(roots),
                "hash": hashes[roots],
            }
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component, size`` for the string IDs in edges ``a, b``; a component's ID is its smallest node.

    Each iteration contracts every node into the lowest-hash node that any task can reach through its local edges.
    Even if no task sees two adjacent edges, this shrinks any graph by a constant factor per iteration (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020).
    """
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    edges = materialize(edges.select(endpoints).distinct())
    mappings = []
    for seed in count():
        hashed = edges.withColumns(
            {f"hash_{end}": F.xxhash64(F.lit(seed), end) for end in ("a", "b")}
        )
        local_roots = hashed.mapInArrow(
            _find_local_roots, "node string, into string, hash long"
        )
        mappings.append(
            materialize(
                local_roots.groupBy("node").agg(F.min_by("into", "hash").alias("into"))
            )
        )
        for end in ("a", "b"):
            edges = (
                skew_join(edges, mappings[-1].toDF(end, "into"), end)
                .withColumn(end, F.col("into"))
                .drop("into")
            )
        edges, metrics = materialize_measured(
            edges.filter("a != b").select(endpoints).distinct(), links=F.count("*")
        )
        if not metrics["links"]:
            break

    roots = mappings.pop()
    for mapping in reversed(mappings):
        resolved = skew_join(mapping, roots.toDF("into", "root"), "into", "left")
        roots = resolved.select("node", F.coalesce("root", "into").alias("into"))
    roots = materialize(roots)
    components = roots.groupBy("into").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(roots, components, "into").drop("into")


def _deduplicate_groups(memberships: DataFrame) -> DataFrame:
    """Deduplicate groups with identical members by a 128-bit fingerprint and return the remaining memberships."""
    memberships = materialize(memberships.select("group", "member").distinct())
    hash_parts = [F.bit_xor(F.xxhash64(F.lit(seed), "member")) for seed in (1, 2)]
    fingerprints = memberships.groupBy("group").agg(
        F.array(*hash_parts).alias("fingerprint")
    )
    unique_groups = fingerprints.groupBy("fingerprint").agg(
        F.min("group").alias("group")
    )
    return materialize(skew_join(memberships, unique_groups, "group", "semi"))


def hop_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``member, distance``: the minimum hop count from any source ``member``, or null if unreachable.

    Members of the same ``group`` are one hop apart. The breadth-first search alternates between members and
    groups, so member pairs are never enumerated.
    """
    memberships = _deduplicate_groups(memberships)
    levels = []
    frontier = sources.select("member").distinct()
    while True:
        level, metrics = materialize_measured(
            frontier.withColumn("distance", F.lit(len(levels))), members=F.count("*")
        )
        levels.append(level)
        if not metrics["members"]:
            break
        groups = (
            skew_join(memberships, level, "member", "semi").select("group").distinct()
        )
        neighbours = (
            skew_join(memberships, groups, "group", "semi").select("member").distinct()
        )
        # The graph is undirected, so a neighbour is either unvisited or in one of the last two levels.
        frontier = neighbours.join(union_all(levels[-2:]), "member", "anti")
    return (
        memberships.select("member")
        .distinct()
        .join(union_all(levels), "member", "left")
    )


def _build_rank_transitions(
    edges: DataFrame, damping: float, links_per_salt: int
) -> DataFrame:
    """Build PageRank's linear system: each row adds ``base`` plus ``share`` of its ``node``'s rank to its target.

    Each node's outgoing edges are salted to bound the rows per join key. Its restart row (the self-transition
    with a nonzero ``base``) stores the number of salts in ``salts``.
    """
    source, target = F.col("source"), F.col("target")
    outgoing = edges.groupBy(source).agg(
        F.sum("weight").alias("all_weight"),
        F.ceil(F.count("*") / links_per_salt).alias("salts"),
    )
    edge_transitions = skew_join(edges, outgoing, "source").select(
        source,
        F.pmod(F.xxhash64(target), "salts").alias("salt"),
        target,
        (damping * F.col("weight") / F.col("all_weight")).alias("share"),
    )
    nodes = (
        edges.select(F.explode(F.array(source, target)).alias("source"))
        .distinct()
        .join(outgoing, "source", "left")
    )
    restarts = nodes.select(
        source, source.alias("target"), F.lit(1.0).alias("base"), "salts"
    )
    transitions = union_all([edge_transitions, restarts]).fillna(
        {"salt": 0, "share": 0, "base": 0, "salts": 1}
    )
    return materialize(transitions.withColumnRenamed("source", "node"))


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 3e-4,
    links_per_salt: int = LINKS_PER_SALT,
) -> DataFrame:
    """Compute PageRank over weighted edges ``source, target, weight``; return ``node, rank`` with ranks summing to 1.

    Dangling nodes distribute their rank over all nodes. This scales every rank equally, so it is handled
    by a single normalization at the end. Iteration stops when every node's remaining relative error, estimated
    from its latest change, is below ``tolerance``.
    """
    transitions = _build_rank_transitions(edges, damping, links_per_salt)
    ranks = transitions.filter(F.col("base") > 0).select(
        "node", "salts", F.lit(1 / (1 - damping)).alias("rank")
    )
    decay = damping**_CHECKPOINT_INTERVAL
    while True:
        previous = ranks.select("node", F.col("rank").alias("before"))
        for _ in range(_CHECKPOINT_INTERVAL):
            salted = ranks.select(
                "node",
                "rank",
                F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
            )
            contribs = transitions.join(salted, ["node", "salt"]).groupBy("target")
            ranks = contribs.agg(
                F.max("salts"), F.expr("sum(base + share * rank)")
            ).toDF("node", "salts", "rank")
        ranks, metrics = materialize_measured(
            ranks.join(previous, "node"),
            change=F.max(F.abs(F.col("before") / F.col("rank") - 1)),
            total=F.sum("rank"),
        )
        if (metrics["change"] or 0) * decay / (1 - decay) <= tolerance:
            return ranks.select(
                "node", (F.col("rank") / metrics["total"]).alias("rank")
            )
