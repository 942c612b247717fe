"""Array helpers for the steps that run inside tasks.

Items of unequal length are kept as one flat array with *bounds*: item ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20
CACHE_BLOCK = 1 << 15

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """The bounds of items with these lengths."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """The item that each flat position belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each item's sum of whole numbers or flags."""
    return np.diff(lengths_to_bounds(values).take(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start with its length, end to end."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row starts a run of equal rows."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def find_runs(
    wanted: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the longest runs of wanted rows in which no column changes."""
    starts = np.flatnonzero(changes(wanted, *columns))
    return starts[wanted[starts]], np.diff(starts, append=len(wanted))[wanted[starts]]


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each position below ``size`` lies in one of the intervals, which may overlap."""
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.subtract.at(depth, ends, np.int32(1))
    return np.cumsum(depth, out=depth)[:-1] > 0


def blocks(weights: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive slices of the items, each weighing less than ``size`` without its last item."""
    starts = np.flatnonzero(changes(lengths_to_bounds(weights)[:-1] // size))
    return (slice(*ends) for ends in pairwise([*starts.tolist(), len(weights)]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort``, several times as fast, for unsigned keys that leave room for a position in 64 bits."""
    if (keys[1:] >= keys[:-1]).all():
        return np.arange(len(keys))
    bits = len(keys).bit_length()
    tagged = keys.astype(np.uint64)
    tagged <<= bits
    tagged |= np.arange(len(keys), dtype=np.uint64)
    tagged.sort()
    tagged &= (1 << bits) - 1
    return tagged.view(np.int64)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable ``argsort`` of 64-bit hashes, and the hashes in that order. Their leading bits settle nearly all."""
    order = stable_argsort(hashes >> len(hashes).bit_length())
    hashes = hashes.take(order)
    if (hashes[1:] < hashes[:-1]).any():
        mended = np.argsort(hashes, kind="stable")
        return order[mended], hashes[mended]
    return order, hashes


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 64-bit hashes in ascending order, and each hash's place among them."""
    order, hashes = sort_hashes(hashes)
    is_new = changes(hashes)
    places = np.empty(len(hashes), np.int64)
    places[order] = np.cumsum(is_new) - 1
    return hashes.compress(is_new), places


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one."""
    values = values * _GOLDEN_RATIO
    values ^= values >> 29
    return values


def hash_rows(columns: Sequence[np.ndarray], seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each row of integer columns, worked out in blocks that fit the CPU's cache."""
    hashes = np.empty(len(columns[0]), np.uint64)
    for start in range(0, len(hashes), CACHE_BLOCK):
        rows = slice(start, start + CACHE_BLOCK)
        block = np.array([seed + 1], np.uint64)
        for column in columns:
            block = mix64(block) + column[rows].astype(np.uint64)
        hashes[rows] = mix64(mix64(block))
    return hashes


def hash_each(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_numpy(strings.cast(pa.binary()))), np.uint64
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """``hash_each`` for strings that come often."""
    distinct = strings.dictionary_encode()
    return hash_each(distinct.dictionary)[as_numpy(distinct.indices)]


def group_equal_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal rows side by side, and whether each row in that order starts a group.

    Rows are sorted by hash and compared in full with neighbours of the same hash. If any differ, all are sorted
    again by another hash, so the groups are exact.
    """
    for seed in count():
        order, hashes = sort_hashes(hash_rows(columns, seed))
        starts = changes(hashes)
        repeats = np.flatnonzero(~starts)
        rows, neighbours = order.take(repeats), order.take(repeats - 1)
        if all(
            np.array_equal(column.take(rows), column.take(neighbours))
            for column in columns
        ):
            return order, starts


def as_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings end to end, and their bounds."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    if not len(strings) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(strings) + 1, np.int64)
    bounds = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def concat_groups(strings: pa.Array, bounds: np.ndarray) -> pa.Array:
    """The strings between each pair of bounds as one."""
    data, byte_bounds = flatten_bytes(strings)
    return binary_array(data, byte_bounds[bounds])


def slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Stretches of the bytes, which may overlap."""
    whole = data.tobytes()
    return [
        whole[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs of characters between ASCII white space, and each text's bounds among them."""
    pieces = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = pieces.flatten()
    bounds = as_numpy(pieces.offsets).astype(np.int64)
    is_word = as_numpy(pc.binary_length(words)) > 0
    return words.filter(is_word), bounds - np.searchsorted(
        np.flatnonzero(~is_word), bounds
    )


def space_terminated_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the words with one space after each, and their bounds."""
    return flatten_bytes(pc.binary_join_element_wise(words, "", " "))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word that ``split_words`` gives, and each text's bounds among them.

    No string is made. A word is read where it lies, in *limbs* of eight bytes. Its hash is the sum of those of its
    limbs, each scrambled together with the number of bytes from there to the word's end.
    """
    data, text_bounds = space_terminated_bytes(texts.cast(pa.string()))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    limbs = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_limbs(places: np.ndarray, left: np.ndarray) -> np.ndarray:
        own_bytes = limbs[places] << (64 - 8 * np.minimum(left, 8)).view(np.uint64)
        return hash_rows([left, own_bytes, left])

    hashes = hash_limbs(starts, ends - starts)
    longer = np.flatnonzero(ends - starts > 8)
    n_further = (ends[longer] - starts[longer] - 1) // 8
    words = np.repeat(longer, n_further)
    places = starts[words] + 8 * concat_ranges(np.ones_like(longer), n_further)
    np.add.at(hashes, words, hash_limbs(places, ends[words] - places))
    return hashes, np.searchsorted(starts, text_bounds)


def window_counts(bounds: np.ndarray, width: int) -> np.ndarray:
    """How many windows of ``width`` positions fit in each item."""
    return np.maximum(np.diff(bounds) - width + 1, 0)


def text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in batches with about ``size`` bytes of ``text``, which bounds the arrays made from them."""
    for batch in batches:
        for block in blocks(as_numpy(pc.binary_length(batch["text"])) + 1, size):
            yield batch[block]
