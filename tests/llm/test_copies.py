"""Tests for exact and near-duplicate detection against brute-force references."""

import hashlib
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from matchlake.llm import exact_copies, golay
from matchlake.llm.exact_copies import (
    drop_exact_copies,
    find_exact_copies,
    frequent_candidates,
)
from matchlake.llm.near_copies import (
    drop_near_copies,
    find_near_copies,
    link_fingerprints,
)
from tests.llm.corpus import (
    age,
    split_lowercase_words,
    make_edge_case_documents,
    generate_text,
    table,
    words_of,
)
from tests.support.compare import collect_sorted_tuples


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize("counters", [1, 3, 4096])
def test_exact_deduplication_keeps_one_row_for_frequent_and_rare_texts(spark, counters):
    documents = make_edge_case_documents() + [
        (200 - i, "Not found" + " " * (i % 3)) for i in range(60)
    ]
    groups = {}
    for doc_id, text in sorted(
        documents, key=lambda row: (-len(row[1] or ""), age(row[0]))
    ):
        groups.setdefault("".join(words_of(text)), []).append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).digest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]
    documents_df = table(spark, documents)
    assert collect_sorted_tuples(find_exact_copies(documents_df, counters)) == sorted(
        expected, key=repr
    )
    deduplicated_df = drop_exact_copies(documents_df, counters)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        ids[0] for ids in groups.values()
    )


def test_merged_sketches_retain_all_frequent_items(spark):
    digest_sql = "CASE WHEN id < 7000 THEN -1 WHEN id % 5 = 0 THEN -2 ELSE id % 997 END AS digest"
    candidates_df = frequent_candidates(
        spark.range(20_000).selectExpr("id AS serial", digest_sql), 20_000, counters=8
    )
    found = {row.digest for row in candidates_df.collect()}
    assert {-1, -2} <= found and len(found) <= 8


@pytest.mark.parametrize(
    ("rows_per_summary", "n_shuffles"), [(1_000_000, 1), (5_000, 3)]
)
def test_finds_borderline_frequent_items_shuffling_only_sketches(
    spark, monkeypatch, rows_per_summary, n_shuffles
):
    monkeypatch.setattr(exact_copies, "_ROWS_PER_SUMMARY", rows_per_summary)
    monkeypatch.setattr(exact_copies, "_SUMMARIES_PER_MERGE", 3)
    clustered = "WHEN id < 30030 THEN -1 - id div 1001"
    scattered = "WHEN id % 69 < 30 THEN -31 - id % 69"
    items_df = spark.range(0, 100_000, 1, 20).selectExpr(
        f"CASE {clustered} {scattered} ELSE id END AS digest"
    )
    frequent = {
        row.digest
        for row in items_df.groupBy("digest").count().filter("count > 1000").collect()
    }
    candidates_df = frequent_candidates(items_df, 100_000, counters=99)
    plan = candidates_df._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffle_inputs = [child for node, child in pairwise(plan) if "Exchange" in node]
    assert len(shuffle_inputs) == n_shuffles and all(
        "partial_approx_top_k" in node for node in shuffle_inputs
    )
    found = {row.digest for row in candidates_df.collect()}
    assert len(frequent) == 60 and frequent <= found and len(found) <= 99


def reference_fingerprint(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_connected_components(nodes: set[int], edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_near_duplicate_pairs(
    fingerprints: set[int], max_distance: int = 4
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_near_duplicate_groups_match_connected_components(spark):
    words = words_of(generate_text(9, 1500))
    edited = [
        (300 + i, " ".join(words[: 100 * i] + ["edit"] + words[100 * i :]))
        for i in range(8)
    ]
    documents = make_edge_case_documents() + edited
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in documents]
    distinct = {fingerprint for _, fingerprint in fingerprints}
    groups = find_connected_components(distinct, find_near_duplicate_pairs(distinct))
    assert max(map(len, groups.values())) > 2
    min_ids = {
        group: min((i for i, f in fingerprints if f in group), key=age)
        for group in groups.values()
    }

    documents_df = table(spark, documents)
    assert collect_sorted_tuples(find_near_copies(documents_df)) == sorted(
        ((i, f, min_ids[groups[f]]) for i, f in fingerprints), key=repr
    )
    deduplicated_df = drop_near_copies(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        min_ids.values()
    )


@pytest.mark.parametrize(
    ("most_bits", "homes_per_tile"), [(4, 4096), (4, 2), (2, 4096)]
)
def test_components_match_all_pairs_reference_with_and_without_tiling(
    spark, most_bits, homes_per_tile
):
    rng, fingerprints = random.Random(3), [0]
    for _ in range(700):
        flipped_bits = rng.sample(range(64), rng.choice([1, 2, 3, 4, 4, 4, 5, 30]))
        fingerprints.append(
            to_signed_int64(
                rng.choice(fingerprints[:3] + fingerprints[-3:])
                ^ sum(1 << bit for bit in flipped_bits)
            )
        )
    distinct = set(fingerprints)
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in distinct], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, most_bits, homes_per_tile).collect()
    assert find_connected_components(distinct, edges) == find_connected_components(
        distinct, find_near_duplicate_pairs(distinct, most_bits)
    )


@given(
    st.integers(-(2**63), 2**63 - 1),
    st.sets(st.integers(0, 63), max_size=golay.MAX_HAMMING_DISTANCE),
)
def test_fingerprints_within_max_hamming_distance_share_a_key(
    fingerprint, flipped_bits
):
    neighbor = to_signed_int64(fingerprint ^ sum(1 << bit for bit in flipped_bits))
    keys, neighbor_keys = (
        golay.fuzzy_keys(np.array([value])) for value in (fingerprint, neighbor)
    )
    assert set(keys["key"][keys["home"]]) & set(neighbor_keys["key"])


def test_golay_code_is_perfect():
    nearest = golay.nearby_codewords(np.arange(1 << 23, dtype=np.int32))[:, 0]
    assert np.bincount(nearest).tolist() == [2048] * 4096
