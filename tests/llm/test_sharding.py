"""Tests for assigning rows to shards in a weighted shard tree."""

import json
import math
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
import xxhash
from pyspark.sql import functions as F

from matchlake.llm.queries import shard_report
from matchlake.llm.sharding import (
    Shard,
    assign_shards,
    choose_shard,
    plan_rebalance,
    read_shard,
    build_uniform_tree,
    write_shards,
)
from tests.llm.corpus import make_edge_case_documents, table
from tests.support.compare import stored, collect_sorted_tuples

N_KEYS = 30_000
WEIGHTED_SHARDS = [
    Shard(0, "east", "a", 1),
    Shard(1, "east", "a", 3),
    Shard(2, "east", "b", 0.5),
    Shard(3, "west", "a", 2, closed=True),
    Shard(4, "west", "a", 1),
    Shard(5, "west", "c", 4, closed=True),
    Shard(9, "north", "a", 2.5),
    Shard(7, "south", "a", 1, closed=True),
]


def reference_shard(key: int | None, shards: list[Shard]) -> int:
    """Return the open shard with the smallest rendezvous hash score gap to the best sibling, summed over all levels."""
    key_hash = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
    seed = xxhash.xxh64_intdigest(key_hash.to_bytes(8, "little"), 42)

    def score_node(path: tuple) -> float:
        uniform = (
            (xxhash.xxh64_intdigest(json.dumps(path).encode(), seed) >> 11) + 1
        ) / 2**53
        return -math.log(uniform) / sum(
            shard.weight for shard in shards if shard.path[: len(path)] == path
        )

    def sum_score_gaps(path: tuple) -> float:
        siblings = {
            shard.path[: len(path)]
            for shard in shards
            if shard.path[: len(path) - 1] == path[:-1]
        }
        return (
            score_node(path)
            - min(map(score_node, siblings))
            + (sum_score_gaps(path[:-1]) if len(path) > 1 else 0)
        )

    return min(
        (shard for shard in shards if not shard.closed),
        key=lambda shard: sum_score_gaps(shard.path),
    ).number


@pytest.fixture
def keys(spark):
    return spark.range(N_KEYS).toDF("doc_id")


@pytest.mark.parametrize(
    "shards",
    [build_uniform_tree(16), build_uniform_tree(11), WEIGHTED_SHARDS],
    ids=["full", "growing", "uneven"],
)
def test_assignment_matches_reference_and_is_proportional_to_weight(keys, shards):
    shard_by_key = dict(
        collect_sorted_tuples(
            keys.withColumn("shard", choose_shard(F.col("doc_id"), shards))
        )
    )
    assert all(shard_by_key[key] == reference_shard(key, shards) for key in range(200))
    weights = {shard.number: shard.weight for shard in shards if not shard.closed}
    row_counts = Counter(shard_by_key.values())
    assert row_counts.keys() == weights.keys()
    for shard_id, weight in weights.items():
        expected = N_KEYS * weight / sum(weights.values())
        assert abs(row_counts[shard_id] - expected) < 4 * math.sqrt(expected)


@pytest.mark.parametrize("n_shards", [1, 3, 4, 8, 16, 17, 21])
def test_adding_shard_moves_only_its_share_of_rows(keys, n_shards):
    moves = collect_sorted_tuples(
        plan_rebalance(
            keys, build_uniform_tree(n_shards), build_uniform_tree(n_shards + 1)
        )
    )
    assert {(source, target) for source, target, _ in moves} == {
        (source, n_shards) for source in range(n_shards)
    }
    assert sum(n_rows for *_, n_rows in moves) == pytest.approx(
        N_KEYS / (n_shards + 1), rel=0.1
    )


def test_reweighting_moves_no_rows_between_unchanged_subtrees(keys):
    baseline = build_uniform_tree(24)
    upweighted = [
        replace(shard, weight=3) if shard.number == 0 else shard for shard in baseline
    ]
    for source, target, _ in collect_sorted_tuples(
        plan_rebalance(keys, baseline, upweighted)
    ):
        subtree_size = next(
            size for size in (8, 4, 1) if source // size != target // size
        )
        assert target < subtree_size

    reweighted = [
        replace(shard, weight={0: 1.5, 1: 0.5}.get(shard.number, 1))
        for shard in baseline
    ]
    intra_rack_moves = [(1, 0), (1, 2), (1, 3), (2, 0), (3, 0)]
    assert (
        collect_sorted_tuples(
            plan_rebalance(keys, baseline, reweighted), "source", "target"
        )
        == intra_rack_moves
    )
    drained = [replace(shard, closed=shard.number == 5) for shard in baseline]
    assert set(
        collect_sorted_tuples(plan_rebalance(keys, baseline, drained), "source")
    ) == {(5,)}


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    documents = make_edge_case_documents() + [
        (None, f"a hot key {i}") for i in range(60)
    ]
    df = table(
        spark, documents, shard=["clash"] * len(documents), slot=[None] * len(documents)
    )
    assigned_df = assign_shards(df, WEIGHTED_SHARDS, stretch_rows=2)
    assert assigned_df.select("row.*").columns == df.columns
    actual = collect_sorted_tuples(
        assigned_df.select("shard", "slot", "row.doc_id", "row.text")
    )
    assert Counter((doc_id, text) for *_, doc_id, text in actual) == Counter(documents)
    slots_by_shard = defaultdict(list)
    for shard, slot, doc_id, _ in actual:
        assert shard == reference_shard(doc_id, WEIGHTED_SHARDS)
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    reassigned_df = assign_shards(df.repartition(7), WEIGHTED_SHARDS)
    assert (
        collect_sorted_tuples(
            reassigned_df.select("shard", "slot", "row.doc_id", "row.text")
        )
        == actual
    )


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    df = table(spark, make_edge_case_documents())
    shards = build_uniform_tree(3)
    assignments = sorted(
        collect_sorted_tuples(
            assign_shards(df, shards).select("shard", "slot", "row.text")
        )
    )
    summary_df = write_shards(df, shards, str(tmp_path / "shards"))
    assert dict(collect_sorted_tuples(summary_df, "shard", "n_rows")) == Counter(
        shard for shard, *_ in assignments
    )
    shard_df = read_shard(spark, str(tmp_path / "shards"), 1)
    assert shard_df.columns == df.columns
    assert [row.text for row in shard_df.collect()] == [
        text for shard, _, text in assignments if shard == 1
    ]
    assert write_shards(table(spark, []), shards, str(tmp_path / "none")).isEmpty()


@pytest.mark.parametrize(
    "shards",
    [
        [],
        build_uniform_tree(0),
        [Shard(0, "a", "a", 0)],
        [Shard(0, "a", "a"), Shard(0, "b", "b")],
        WEIGHTED_SHARDS[-1:],
    ],
)
def test_rejects_invalid_shard_tree(spark, shards):
    with pytest.raises(ValueError):
        choose_shard(F.lit(1), shards)


def test_shard_report(spark, samples):
    data_dir = str(samples / "sf0.001")
    trees = (build_uniform_tree(16), build_uniform_tree(17))
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in stored(data_dir, "documents")
    }
    expected = [
        (
            i,
            len(text) + 1,
            zlib.crc32(text),
            "key",
            *(reference_shard(i, tree) for tree in trees),
        )
        for i, text in texts.items()
    ]
    assert collect_sorted_tuples(shard_report(spark, data_dir).drop("slot")) == sorted(
        expected, key=repr
    )
