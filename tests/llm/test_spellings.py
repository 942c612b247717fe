"""Tests for grouping spelling variants. The words and their misspellings are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchlake.llm import spellings
from matchlake.llm.sorted_scan import SortedLists
from matchlake.llm.spellings import (
    group_spellings,
    unify_spellings,
    extract_word_occurrences,
)
from tests.llm.corpus import table
from tests.support.compare import collect_sorted_tuples


def generate_single_edits(word: str, alphabet: set[str]) -> set[str]:
    """Return all strings at edit distance 1 from the word, using the given alphabet."""
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {
        prefix + char + suffix[skip:]
        for prefix, suffix in splits
        for char in ("", *alphabet)
        for skip in (0, 1)
    } - {word}


def reference_spelling_groups(
    counts: Counter, least_letters: int = 7, min_count: int = 2, dominance: int = 10
) -> list[tuple]:
    counts = {
        word: n
        for word, n in counts.items()
        if word and len(word) >= least_letters and n >= min_count
    }
    alphabet = set("".join(counts))
    neighbors = {
        word: generate_single_edits(word, alphabet) & counts.keys() for word in counts
    }
    best_neighbors = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    parents = {
        word: other
        for word, other in best_neighbors.items()
        if counts[other] >= dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    rows = [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    ]
    return sorted(rows, key=repr)


def make_occurrences_df(spark, counts: dict):
    words = pa.table(
        {
            "word": pa.array(counts, pa.string()),
            "n": pa.array(counts.values(), pa.int32()),
        }
    )
    conflicting_cols = dict.fromkeys(("head", "form", "root", "task"), F.lit(0))
    return (
        spark.createDataFrame(words)
        .withColumn("n", F.explode(F.array_repeat("n", "n")))
        .withColumns(conflicting_cols)
    )


@settings(max_examples=300, deadline=None)
@given(st.data(), st.lists(st.integers(1, 5), min_size=1, max_size=4))
def test_scan_finds_exactly_the_entries_at_edit_distance_one(data, widths):
    lists = [
        sorted(
            data.draw(st.sets(st.text("a\0🙂", min_size=w, max_size=w + 1), min_size=1))
        )
        for w in widths
    ]
    entries = [
        (list_id, string) for list_id, strings in enumerate(lists) for string in strings
    ]
    query_indices = [
        i
        for i, (list_id, string) in enumerate(entries)
        if len(string) == widths[list_id]
    ]
    is_list_start = np.array(
        [string == lists[list_id][0] for list_id, string in entries]
    )
    batches = SortedLists(
        pa.array([string for _, string in entries]), is_list_start
    ).scan(np.array(query_indices, int))
    actual = [
        (entries[query_idx], entries[match_idx], appended)
        for matches in batches
        for query_idx, match_idx, appended in zip(*matches)
    ]
    assert sorted(actual) == [
        ((list_id, string), (list_id, candidate), candidate[:-1] == string)
        for list_id, string in map(entries.__getitem__, query_indices)
        for candidate in lists[list_id]
        if candidate in generate_single_edits(string, set(candidate))
    ]


def test_scan_prunes_prefixes_at_edit_distance_two():
    class ReadCountingArray(np.ndarray):
        reads = 0

        def __getitem__(self, indices):
            ReadCountingArray.reads += 1
            return np.asarray(self)[indices]

    strings = ["".join(letters) for letters in product("abcdef", repeat=6)]
    lists = SortedLists(pa.array(strings), np.arange(len(strings)) == 0)
    lists._skip = lists._skip.view(ReadCountingArray)
    assert (
        sum(len(matches.entry) for matches in lists.scan(np.array([20_000]))) == 6 * 5
    )
    assert ReadCountingArray.reads < len(strings) / 50


@pytest.mark.parametrize("task_words", [100_000, 30])
def test_groups_match_brute_force_regardless_of_task_size(spark, task_words):
    rng = random.Random(5)
    stems = ["".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(900)]
    words = [
        rng.choice(["", "", "sharedhead"]) + stem + rng.choice(["", "", "aaa"])
        for stem in stems
    ]
    counts = Counter({word: rng.choice([1, 2, 2, 4, 9, 20, 50]) for word in words})
    groups_df = group_spellings(
        make_occurrences_df(spark, counts),
        least_letters=1,
        dominance=2,
        task_words=task_words,
    )
    assert collect_sorted_tuples(groups_df) == reference_spelling_groups(
        counts, least_letters=1, dominance=2
    )


def test_long_common_prefix_does_not_skew_block_sizes(spark):
    words_df = (
        spark.range(3_000)
        .select(F.format_string("averylongandcommonhead%04d", "id"), "id")
        .toDF("word", "n")
    )
    block_sizes_df = (
        spellings._assign_blocks(words_df, 50).groupBy("head", "tail", "width").count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] <= 100


def test_grouping_resolves_canonical_forms_ties_and_chains(spark):
    chain = {
        "abcdefg": 2,
        "abcdefgh": 20,
        "abcdefghi": 200,
        "abcdefghij": 2_000,
        "abcdefghijk": 20_000,
    }
    tied = {"lantern": 3, "lanterné": 30, "lanternz": 30, "pattern": 3, "patterns": 29}
    ignored = {"lanterns": 1, "lanter": 900, "": 5, None: 5}
    assert sorted(
        collect_sorted_tuples(
            group_spellings(
                make_occurrences_df(spark, chain | tied | ignored | {"solitary": 2})
            )
        )
    ) == [
        ("abcdefg", "abcdefgh", "abcdefghijk", 2, 1, 20),
        ("abcdefgh", "abcdefghi", "abcdefghijk", 20, 2, 200),
        ("abcdefghi", "abcdefghij", "abcdefghijk", 200, 2, 2_000),
        ("abcdefghij", "abcdefghijk", "abcdefghijk", 2_000, 2, 20_000),
        ("abcdefghijk", None, "abcdefghijk", 20_000, 1, None),
        ("lantern", "lanternz", "lanternz", 3, 2, 30),
        ("lanternz", None, "lanternz", 30, 2, None),
        ("lanterné", None, "lanterné", 30, 2, None),
        ("pattern", None, "pattern", 3, 1, None),
        ("patterns", None, "patterns", 29, 1, None),
        ("solitary", None, "solitary", 2, 0, None),
    ]


def test_extracts_letter_sequences_of_any_length_as_words(spark):
    long_word = "ab" * 5_000
    texts = [
        "ÉCLAIRS, Éclairs9éclairs short ŁÓDŹabcdefg",
        None,
        "",
        *[f"{long_word} {long_word[1:]}"] * 2,
    ]
    words_df = extract_word_occurrences(table(spark, [(1, text) for text in texts]))
    assert sorted(
        collect_sorted_tuples(group_spellings(words_df), "word", "n", "n_near")
    ) == [
        (long_word, 2, 1),
        (long_word[1:], 2, 1),
        ("Éclairs", 2, 0),
    ]


def test_unify_spellings_replaces_only_whole_word_variants_and_preserves_case(spark):
    cases = [
        (1, "tournament " * 2_000 + "événement " * 20, None),
        (
            2,
            "Tornament, TORNAMENT!\n🙂tornament9 tornaments",
            "Tournament, TOURNAMENT!\n🙂tournament9 tornaments",
        ),
        *[(3, "un évènement", "un événement")] * 2,
        (3, "x " * 200_000 + "tornament", "x " * 200_000 + "tournament"),
        (None, "tornament", "tournament"),
        *[(4, None, None), (5, "", None), (6, "nothing misspelt", None)],
    ]
    documents_df = table(spark, [(doc_id, text) for doc_id, text, _ in cases])
    groups_df = group_spellings(extract_word_occurrences(documents_df))
    unified_df = unify_spellings(documents_df, groups_df)
    expected = [(doc_id, corrected or text) for doc_id, text, corrected in cases]
    assert collect_sorted_tuples(unified_df, "doc_id", "text") == sorted(
        expected, key=repr
    )
    assert unified_df.dtypes == documents_df.dtypes and collect_sorted_tuples(
        unified_df.drop("text")
    ) == collect_sorted_tuples(documents_df.drop("text"))
    assert unify_spellings(documents_df.limit(0), groups_df).isEmpty()
    assert collect_sorted_tuples(
        unify_spellings(documents_df, groups_df.limit(0))
    ) == collect_sorted_tuples(documents_df)
