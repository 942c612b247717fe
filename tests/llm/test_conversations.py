"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchlake.llm import centroids
from matchlake.llm.centroids import descendant_sums
from matchlake.llm.conversations import build_trie, with_turn_texts
from matchlake.llm.queries import describe_nodes
from matchlake.sources.scratch import create_small_table
from tests.llm.corpus import words_of
from tests.support.compare import collect_sorted_tuples

type Conversations = dict[int, list[tuple[str, str]]]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_prefix_nodes(conversations: Conversations) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    children = Counter(node[:-1] for node in ids_by_prefix if node)
    leaves = Counter()
    saved_words = Counter()
    for node, ids in ids_by_prefix.items():
        for ancestor in (node[:depth] for depth in range(len(node) + 1)):
            leaves[ancestor] += not children[node]
            saved_words[ancestor] += (
                (len(ids) - 1) * len(words_of(node[-1][1])) if node else 0
            )
    rows = []
    for node, ids in ids_by_prefix.items():
        terminal_hash = sha256(
            ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        )
        parent = ids_by_prefix[node[:-1]][0] if node else None
        rows.append(
            (
                ids[0],
                len(node),
                parent,
                len(ids),
                children[node],
                leaves[node],
                saved_words[node],
                terminal_hash,
            )
        )
    return sorted(rows, key=repr)


def make_turns_df(spark, rows: list[tuple]):
    conflicting_columns = dict.fromkeys(
        ("node", "depth", "digest", "top", "words"), F.lit("clash")
    )
    turns_df = create_small_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.repartition(3).withColumns(conflicting_columns)


def flatten_conversations(conversations: Conversations) -> list[tuple]:
    return [
        (i, 10 * index, *turn)
        for i, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]


def make_branching_conversations() -> Conversations:
    """Generate conversations that branch at varying depths. A third are identical, and one is much longer."""
    rng = random.Random(3)
    turns = [
        ("user", "hello there"),
        ("assistant", "hello there"),
        ("user", "one more\tthing  now"),
        ("", ""),
    ]
    conversations = {7: rng.choices(turns, k=60)}
    for conv_id in rng.sample(range(-50_000, 50_000), 60):
        base = rng.choice(list(conversations.values()))
        conversations[conv_id] = base[: rng.randint(0, len(base))] + rng.choices(
            turns, k=rng.randint(1, 3)
        )
    return conversations | {2**40 - 9_000 * i: turns[:2] for i in range(30)}


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.integers(1, 50), st.integers(-9, 9)),
        min_size=1,
        max_size=60,
    )
)
def test_centroid_decomposition_computes_descendant_sums(nodes):
    parent_offsets, weights, values = map(np.array, zip(*nodes))
    parents = np.maximum(np.arange(len(nodes)) - parent_offsets, 0)
    sums = values.copy()
    for node in np.flatnonzero(parents != np.arange(len(nodes)))[::-1]:
        weights[parents[node]] += weights[node]
        sums[parents[node]] += sums[node]
    assert (
        descendant_sums(parents, weights, values[:, None]).ravel().tolist()
        == (sums - values).tolist()
    )


@pytest.mark.parametrize(
    ("task_nodes", "n_splits"), [(100_000, range(1)), (25, range(2, 6))]
)
def test_trie_matches_reference_with_and_without_splits(
    spark, monkeypatch, task_nodes, n_splits
):
    split_calls, original_split = [], centroids._split
    monkeypatch.setattr(
        centroids,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    conversations = make_branching_conversations()
    trie = build_trie(
        make_turns_df(spark, flatten_conversations(conversations)),
        task_nodes=task_nodes,
        chunk_rows=task_nodes,
    )
    assert collect_sorted_tuples(describe_nodes(trie)) == reference_prefix_nodes(
        conversations
    )
    assert len(split_calls) in n_splits


def test_trie_handles_edge_case_turns(spark):
    long_text = "word " * 300_000
    rows = [
        *[(1, None, "user", long_text), (1, 5, None, None)],
        *[(2, -3, "user", long_text), (2, 0, "", ""), (2, 0, "", "")],
        *[(3, 0, "use", "r" + long_text), (None, 0, "user", "belongs nowhere")],
    ]
    turns_df = make_turns_df(spark, rows)
    trie = build_trie(
        turns_df,
        create_small_table(spark, [(10,), (9,), (9,), (1,), (None,)], "conv_id int"),
    )
    assert sorted(collect_sorted_tuples(describe_nodes(trie))) == [
        (1, 0, None, 5, 2, 2, 300_000, sha256("9,10")),
        (1, 1, 1, 2, 1, 1, 300_000, sha256("")),
        (1, 2, 1, 2, 1, 1, 0, sha256("1")),
        (2, 3, 1, 1, 0, 1, 0, sha256("2")),
        (3, 1, 1, 1, 0, 1, 0, sha256("3")),
    ]
    assert collect_sorted_tuples(
        with_turn_texts(trie, turns_df), "conv_id", "depth", "role", "text"
    ) == [
        (1, 1, "user", long_text),
        (1, 2, "", ""),
        (2, 3, "", ""),
        (3, 1, "use", "r" + long_text),
    ]


def test_tied_turn_numbers_are_ordered_deterministically(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 4, "user", "b"),
        (2, 4, "user", "a"),
    ]
    assert collect_sorted_tuples(
        build_trie(make_turns_df(spark, rows)).nodes, "depth", "n_convs"
    ) == [(0, 2), (1, 2), (2, 2)]
