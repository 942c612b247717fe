"""Tests that word- and byte-level passage deduplication match a brute-force reference under any partitioning."""

from collections.abc import Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm import arrays, repeats
from matchlake.llm.bwt import Transform, merge
from matchlake.llm.repeated_bytes import remove_repeated_bytes
from matchlake.llm.repeated_words import remove_repeated_words
from tests.llm.corpus import (
    age,
    make_edge_case_documents,
    generate_text,
    table,
    words_of,
)
from tests.support.compare import collect_sorted_tuples


def reference_repeat_removal(
    documents: list[tuple[int | None, Sequence]], window: int, join
) -> list[tuple]:
    """Return ``(doc_id, length, removed count, removed spans, remaining content)`` for each word or byte sequence."""
    first_seen = {}
    for doc_id, tokens in sorted(documents, key=lambda document: age(document[0])):
        for i in range(len(tokens) - window + 1):
            first_seen.setdefault(tokens[i : i + window], age(doc_id))
    rows = []
    for doc_id, tokens in documents:
        removed = [False] * len(tokens)
        for i in range(len(tokens) - window + 1):
            if first_seen[tokens[i : i + window]] < age(doc_id):
                removed[i : i + window] = [True] * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed.__getitem__)
            if is_removed
        ]
        remaining = join(
            token for token, is_removed in zip(tokens, removed) if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(tokens),
                sum(removed),
                [{"end": run[-1] + 1, "start": run[0]} for run in runs],
                remaining,
            )
        )
    return sorted(rows, key=repr)


def check_words(spark, documents, window=13, **options):
    expected = reference_repeat_removal(
        [(i, tuple(words_of(text))) for i, text in documents], window, " ".join
    )
    assert (
        collect_sorted_tuples(
            remove_repeated_words(table(spark, documents), window, **options)
        )
        == expected
    )


def check_bytes(spark, documents, window=50, **options):
    expected = reference_repeat_removal(
        [(i, (text or "").encode()) for i, text in documents], window, bytes
    )
    assert (
        collect_sorted_tuples(
            remove_repeated_bytes(table(spark, documents), window, **options)
        )
        == expected
    )


@pytest.mark.parametrize("check", [check_words, check_bytes])
@pytest.mark.parametrize("options", [{}, {"shard_bytes": 20_000}])
def test_edge_case_documents_match_reference(spark, several_shuffles, check, options):
    check(spark, make_edge_case_documents(), **options)


@pytest.mark.parametrize("check", [check_words, check_bytes])
def test_removes_nothing_from_short_or_unique_documents(spark, check):
    check(spark, [(1, "too short"), (2, "too short"), (3, None)])
    check(spark, [(1, generate_text(1, 50)), (2, generate_text(2, 50))])


def spy_on_step(monkeypatch, name: str) -> list[tuple]:
    """Patch the named function in ``repeats`` and return a list that records each call's arguments."""
    calls, original_step = [], getattr(repeats, name)
    monkeypatch.setattr(
        repeats, name, lambda *args: calls.append(args) or original_step(*args)
    )
    return calls


@pytest.mark.parametrize("check", [check_words, check_bytes])
def test_skewed_keys_are_split_without_missing_duplicates(spark, monkeypatch, check):
    compare_calls = spy_on_step(monkeypatch, "_compare")
    reduce_calls = spy_on_step(monkeypatch, "_reduce_singly")
    words = words_of(generate_text(1, 20))
    variants = [
        " ".join([*words[: i % 20], f"edit{i % 173}", *words[i % 20 :]])
        for i in range(300)
    ]
    check(spark, list(enumerate(variants + variants[::-3])), shard_bytes=2_000)
    assert len(compare_calls[0][-1].heavy) > 0 and reduce_calls


def test_skewed_keys_beyond_per_pass_limit_are_split_in_later_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "_HEAVY_SLOTS_PER_PASS", 3)
    compare_calls = spy_on_step(monkeypatch, "_compare")
    check_words(
        spark,
        [(i, f"{generate_text(1, 45)} {generate_text(i, 5)}") for i in range(300)],
        shard_bytes=2_000,
    )
    plans = [
        splits
        for sources, *_, splits in compare_calls
        if sources is compare_calls[0][0]
    ]
    assert (
        sum(len(plan.heavy) for plan in plans)
        > 3
        == max(len(plan.heavy) for plan in plans)
    )


def test_large_near_duplicate_group_is_reduced_until_it_fits_one_bucket(
    spark, monkeypatch
):
    plan_calls = spy_on_step(monkeypatch, "_plan_splits")
    reduce_calls = spy_on_step(monkeypatch, "_reduce_singly")
    text = generate_text(1, 400)
    check_bytes(
        spark,
        [(-i, f"{text[: 40 * i]}edit{text[40 * i :]}") for i in range(60)],
        shard_bytes=60_000,
    )
    assert len(plan_calls) > 1 and not reduce_calls


def test_partial_and_cross_document_windows_do_not_match(spark):
    documents = [
        (1, "a b c"),
        (2, "d e f"),
        (3, "b c d e"),
        (4, "x a b c d y"),
        (0, "d e f"),
    ]
    assert collect_sorted_tuples(
        remove_repeated_words(table(spark, documents), 3, minimiser=1), "doc_id", "text"
    ) == [
        (0, "d e f"),
        (1, "a b c"),
        (2, ""),
        (3, "b c d e"),
        (4, "x y"),
    ]
    check_bytes(spark, documents, 5, anchor=2)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.text("ab\0", min_size=1, max_size=25), min_size=1, max_size=3),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 22),
    st.integers(1, 22),
)
def test_bwt_merge_sorts_suffixes_and_computes_common_prefix_lengths(
    parts, depth, stride
):
    transforms = [
        Transform.of(*arrays.flatten_bytes(pa.array(part)), depth) for part in parts
    ]
    suffixes = [
        [text[offset:] for text in part for offset in range(len(text) + 1)]
        for part in parts
    ]
    rows = [
        part_suffixes[start]
        for part_suffixes, transform in zip(suffixes, transforms)
        for start in transform.starts
    ]

    order, lcp = merge(transforms, depth, stride)
    prefixes = [rows[row][:depth] for row in order]
    assert sorted(order) == list(range(len(rows))) and prefixes == sorted(prefixes)
    for previous, current, actual_lcp in zip(prefixes, prefixes[1:], lcp[1:]):
        if depth in (len(previous), len(current)):
            exact_lcp = len(commonprefix([previous, current]))
            assert (
                actual_lcp == depth
                if exact_lcp == depth
                else exact_lcp - stride < actual_lcp <= exact_lcp
            )


def test_bwt_merge_processes_only_unresolved_blocks(monkeypatch):
    texts = [
        [f"{generate_text(seed, 3_000)} {generate_text(0, 20)}"] for seed in (1, 2)
    ]
    transforms = [
        Transform.of(*arrays.flatten_bytes(pa.array(part)), 50) for part in texts
    ]
    row_counts, original_changes = [], arrays.changes
    monkeypatch.setattr(
        arrays,
        "changes",
        lambda *columns: row_counts.append(len(columns[0]))
        or original_changes(*columns),
    )
    order, lcp = merge(transforms, 50, stride=5)
    assert np.count_nonzero(lcp == 50) >= len(generate_text(0, 20).encode()) - 49
    assert row_counts[0] == len(order) and row_counts[-1] < len(order) / 100
