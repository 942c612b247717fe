"""Tests for word hash collisions and for stored hash array lookups against a dict reference."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm import arrays
from matchlake.llm.hash_arrays import HashArrays, write_bucket_file
from matchlake.llm.parcels import Boxes
from tests.llm.corpus import words_of

UINT64_MAX = 2**64 - 1


def assert_word_hashes_one_to_one(texts: list[str]) -> None:
    hashes, offsets = arrays.hash_words(pa.array(["sliced off", *texts])[1:])
    words = [word for text in texts for word in words_of(text)]
    assert offsets[0] == 0 and np.diff(offsets).tolist() == [
        len(words_of(text)) for text in texts
    ]
    assert (
        len(set(zip(words, hashes.tolist(), strict=True)))
        == len(set(words))
        == len(set(hashes.tolist()))
    )


@settings(deadline=None)
@given(
    st.lists(
        st.text("aab\x00\x08\x0e\x1f\xa0\u20ac \t\n\v\f\r")
        | st.text("ab\x00 ", min_size=20)
    )
)
def test_word_hashes_are_independent_of_position(texts):
    assert_word_hashes_one_to_one(texts + [f"x {text}" for text in texts])


def test_long_words_differing_only_in_chunk_order_or_length_do_not_collide():
    chunks = [
        f"{first}aaaaaa{last}" for first, last in product("abcd\x00", "abcdefg\x00")
    ]
    reordered = map("".join, product(chunks, repeat=3))
    runs = [
        letter * length
        for letter in "a\x00"
        for length in [*range(1, 70), 1_000_000, 1_000_001]
    ]
    assert_word_hashes_one_to_one([" ".join(reordered), *runs])


@pytest.mark.parametrize("n_boxes", [1, 5])
@pytest.mark.parametrize(
    "stored",
    [
        [],
        [7],
        [0, UINT64_MAX],
        [*range(50, 150)],
        [*range(1, 1000, 3), UINT64_MAX - 1],
        [UINT64_MAX // n for n in range(1, 3000)],
    ],
    ids=["none", "one", "extremes", "dense", "one full slot", "uneven"],
)
def test_lookup_matches_only_stored_hashes(tmp_path, stored, n_boxes):
    buckets = Boxes(n_boxes)
    hashes = np.array(stored, np.uint64)
    values = np.arange(1, len(stored) + 1)
    for bucket in range(n_boxes):
        in_bucket = buckets.of(hashes) == bucket
        write_bucket_file(str(tmp_path), bucket, hashes[in_bucket], [values[in_bucket]])
    expected = dict(zip(stored, values, strict=True))
    lookup_keys = [
        (key + offset) % 2**64
        for key in [*stored, 0, 2**63]
        for offset in (1, 0, -1, 0)
    ]
    actual = HashArrays(str(tmp_path), buckets, 1).get(np.array(lookup_keys, np.uint64))
    assert actual[:, 0].tolist() == [expected.get(key, 0) for key in lookup_keys]


def test_entries_are_losslessly_compressed_below_hash_size(tmp_path):
    hashes = np.unique(
        np.random.default_rng(5).integers(0, 1 << 54, 200_000, np.uint64)
    )
    write_bucket_file(str(tmp_path), 0, hashes, [hashes % 7 + 1])
    assert (tmp_path / "0").stat().st_size < 7 * len(hashes)
    store = HashArrays(str(tmp_path), Boxes(1), 1)
    assert np.array_equal(store.get(hashes)[:, 0], hashes % 7 + 1)
    assert not any(
        store.get(hashes[::100] ^ np.uint64(1 << bit)).any() for bit in range(64)
    )
