"""Assign rows to shards in a hierarchy of regions and racks, using built-in Spark functions.

Placement uses weighted rendezvous hashing at each level, like CRUSH's straw2 buckets. Every child gets a *straw score*
from the hash of the row's key and its own name, exponentially distributed with its weight as the rate, and the lowest
score is selected. Children are therefore selected in proportion to their weights. Scores are independent of siblings,
so changing a weight moves rows only into, out of or within the subtrees that contain it.

A shard may also be *closed*: not yet provisioned, or drained. It keeps its weight in the tree. If a subtree would
select a closed shard, its score is penalized by the gap between that shard and the best open one. Because the
exponential distribution is memoryless, open shards still fill in proportion to their weights, and opening a shard
moves rows only into that shard.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from json import dumps
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.llm.columns import row_struct
from matchlake.operators.rows import let

ROWS_PER_RANGE = 50_000

_LEVELS = 3


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. The weight of a rack or region is the sum of its shards' weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    closed: bool = False

    @property
    def path(self) -> tuple[str, str, int]:
        return self.region, self.rack, self.number


def build_uniform_tree(
    n_shards: int, racks_per_region: int = 2, shards_per_rack: int = 4
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0 and assigned to racks in order.

    The last region is padded with closed shards, so adding a shard at any count moves rows only into the new shard.
    """
    shards_per_region = racks_per_region * shards_per_rack
    return [
        Shard(
            number,
            f"region{number // shards_per_region}",
            f"rack{number // shards_per_rack}",
            closed=number >= n_shards,
        )
        for number in range(n_shards + -n_shards % shards_per_region)
    ]


def _build_subtrees(shards: Sequence[Shard], level: int = 1) -> list[dict]:
    """Build the nodes at one level of the tree. ``shards`` must be sorted by path."""
    nodes = []
    for path, group in groupby(shards, lambda shard: shard.path[:level]):
        leaves = list(group)
        node = {
            "name": dumps(path),
            "weight": float(sum(shard.weight for shard in leaves)),
            "impaired": any(shard.closed for shard in leaves),
        }
        nodes.append(
            node
            | (
                {"children": _build_subtrees(leaves, level + 1)}
                if level < _LEVELS
                else {"number": path[-1]}
            )
        )
    return nodes


def _build_tree_literal(shards: Sequence[Shard]) -> Column:
    """Validate the shards and return the regions and their subtrees as a single literal column."""
    if len({shard.number for shard in shards}) < len(shards):
        raise ValueError("two shards have the same number")
    if not all(0 < shard.weight < inf for shard in shards):
        raise ValueError("weights must be positive; close a shard to empty it")
    if all(shard.closed for shard in shards):
        raise ValueError("there is no open shard")
    common_fields = "name: string, weight: double, impaired: boolean"
    schema = f"array<struct<{common_fields}, number: int>>"
    for _ in range(_LEVELS - 1):
        schema = f"array<struct<{common_fields}, children: {schema}>>"
    return F.from_json(
        F.lit(dumps(_build_subtrees(sorted(shards, key=lambda shard: shard.path)))),
        schema,
    )


def _straw_score(key: Column, node: Column) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, node["name"]), 11) + 1) / float(
        1 << 53
    )
    return -F.ln(uniform) / node["weight"]


def _penalized_straw_score(key: Column, node: Column, level: int) -> Column:
    if level == _LEVELS:
        penalty = F.lit(inf)
    else:
        best_open_score = F.array_min(
            F.transform(
                node["children"],
                lambda child: _penalized_straw_score(key, child, level + 1),
            )
        )
        penalty = best_open_score - F.array_min(
            F.transform(node["children"], lambda child: _straw_score(key, child))
        )
    return _straw_score(key, node) + F.when(node["impaired"], penalty).otherwise(0.0)


def _select_leaf(key: Column, nodes: Column, level: int = 1) -> Column:
    scores = F.transform(
        nodes,
        lambda node, i: F.struct(
            _penalized_straw_score(key, node, level), i.alias("place")
        ),
    )
    selected_node = nodes[F.array_min(scores)["place"]]
    if level == _LEVELS:
        return selected_node["number"]
    return let(
        selected_node["children"],
        lambda children: _select_leaf(key, children, level + 1),
    )


def choose_shard(key: Column, shards: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Keys are cast to string before hashing, and null is a valid key."""
    tree = _build_tree_literal(shards)
    return let(
        F.xxhash64(key.cast("string")), lambda key_hash: _select_leaf(key_hash, tree)
    )


def assign_shards(
    df: DataFrame,
    shards: Sequence[Shard],
    key: str = "doc_id",
    stretch_rows: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Return ``shard, slot, row`` for each input row, with its original columns nested in the ``row`` struct.

    Rows with the same key go to the same shard. ``slot`` is a contiguous zero-based index within the shard, including
    duplicate rows. It is ordered by row hash, which randomizes each shard for training and is independent of the input
    partitioning. The hash space is split into ranges of about ``stretch_rows`` rows that are numbered in parallel, so
    no task processes a whole shard. The input is read twice and shuffled once.
    """
    n_ranges = (
        df.count() // (stretch_rows * max(sum(not shard.closed for shard in shards), 1))
        + 1
    )
    hashed_df = df.select(row_struct()).select(
        "row",
        choose_shard(F.col("row")[key], shards).alias("shard"),
        F.xxhash64(F.to_json("row")).alias("hash"),
    )
    bucketed_df = hashed_df.withColumn(
        "stretch", F.shiftright((F.shiftright("hash", 32) + (1 << 31)) * n_ranges, 32)
    )

    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("stretch"))
    offsets_df = (
        bucketed_df.groupBy("shard", "stretch")
        .count()
        .withColumn("offset", running_count - F.col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "stretch").orderBy("hash")
    )
    numbered_df = bucketed_df.withColumn("place", row_number).join(
        offsets_df, ["shard", "stretch"]
    )
    return numbered_df.select(
        "shard", (F.col("offset") + F.col("place") - 1).alias("slot"), "row"
    )


def write_shards(
    df: DataFrame, shards: Sequence[Shard], path: str, key: str = "doc_id"
) -> DataFrame:
    """Write Parquet partitioned by shard to a new directory, and return ``shard, n_rows, n_files`` for the output."""
    assigned_df = assign_shards(df, shards, key)
    assigned_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
    written_df = (
        df.sparkSession.read.schema(assigned_df.schema)
        .parquet(path)
        .select("shard", "_metadata.file_path")
    )
    return written_df.groupBy("shard").agg(
        F.count("*").alias("n_rows"), F.count_distinct("file_path").alias("n_files")
    )


def read_shard(spark: SparkSession, path: str, shard_number: int) -> DataFrame:
    """Read one shard written by ``write_shards``, with its original columns and ordered by slot."""
    return (
        spark.read.parquet(path)
        .filter(F.col("shard") == shard_number)
        .orderBy("slot")
        .select("row.*")
    )


def plan_rebalance(
    df: DataFrame,
    old_shards: Sequence[Shard],
    new_shards: Sequence[Shard],
    key: str = "doc_id",
) -> DataFrame:
    """Return ``source, target, n_rows``: the number of rows a topology change would move between each pair of shards."""
    assignments_df = df.select(
        *(choose_shard(df[key], shards) for shards in (old_shards, new_shards))
    ).toDF("source", "target")
    return (
        assignments_df.filter("source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("n_rows"))
    )
