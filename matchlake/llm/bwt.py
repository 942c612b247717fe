"""Build and merge multi-string Burrows-Wheeler transforms (BWTs).

A transform has one *row* per suffix of its strings, in sorted order, holding the symbol that precedes that suffix.
Symbols are UTF-8 byte values plus one, with 0 reserved as the string terminator.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from matchlake.llm import arrays

_WORD_BYTES = 8


def _pack_words(symbols: np.ndarray, padding: int = 0) -> np.ndarray:
    """Pack the eight symbols starting at each position into a uint64, including ``padding`` positions past the end."""
    padded = np.pad(symbols, (0, _WORD_BYTES + padding))
    return np.ndarray(len(symbols) + padding, ">u8", padded, strides=(1,)).astype(
        np.uint64
    )


def _argsort_with_group_starts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort non-negative keys, and a mask marking the start of each run of equal keys."""
    fits_in_64_bits = int(keys.max()).bit_length() + len(keys).bit_length() <= 64
    order = arrays.stable_argsort(keys) if fits_in_64_bits else np.argsort(keys)
    return order, arrays.changes(keys.take(order))


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    index_bits = len(symbols).bit_length()
    depth = (64 - index_bits) // 8
    keys = _pack_words(symbols) >> 8 * (_WORD_BYTES - depth)
    order = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        key_order, is_group_start = _argsort_with_group_starts(keys)
        suffixes = suffixes.take(key_order)
        ranks = np.maximum.accumulate(slots * is_group_start) + 1
        order[slots], rank[suffixes] = suffixes, ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots = slots.take(tied)
        suffixes = suffixes.take(tied)
        keys = ranks.take(tied) << index_bits | rank.take(suffixes + depth, mode="clip")
        depth = 2 * depth
    return order


def _lcp_array(symbols: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the previous suffix, capped at ``depth``."""
    words = _pack_words(symbols, depth)
    lcp = np.zeros(len(starts), np.int32)
    rows = np.arange(1, len(starts))
    for offset in range(0, depth, _WORD_BYTES):
        diff_bits = words[offset:].take(starts.take(rows)) ^ words[offset:].take(
            starts.take(rows - 1)
        )
        diff_bits.byteswap(inplace=True)
        lcp[rows] = offset + (np.bitwise_count(~diff_bits & diff_bits - 1) >> 3).astype(
            np.int32
        )
        rows = rows[diff_bits == 0]
    return np.minimum(lcp, depth)


@dataclass(frozen=True)
class Transform:
    """A BWT (``symbols``) with its suffix array (``starts``) and LCP array (``common``)."""

    symbols: np.ndarray
    starts: np.ndarray
    common: np.ndarray

    @staticmethod
    def of(data: np.ndarray, bounds: np.ndarray, depth: int) -> "Transform":
        """Build the BWT of the given strings. Offsets count terminators, and LCP values are capped at ``depth``."""
        symbols = np.insert(data + 1, bounds[1:], 0)
        starts = suffix_array(symbols)
        return Transform(
            symbols[starts - 1], starts, _lcp_array(symbols, starts, depth)
        )


class _LFMapping:
    """The last-to-first (LF) mapping of several transforms, with rows numbered consecutively across them."""

    def __init__(self, transforms: Sequence[Transform]):
        # Within a transform, a symbol's n-th occurrence in the first column is its n-th occurrence in the last column.
        offsets = arrays.lengths_to_bounds([len(bwt.symbols) for bwt in transforms])
        next_rows = [
            offset + np.argsort(bwt.symbols, kind="stable")
            for offset, bwt in zip(offsets, transforms)
        ]
        self._known = {1: np.empty(offsets[-1], np.int64)}
        self._known[1][np.concatenate(next_rows)] = np.arange(offsets[-1])

    def back(self, steps: int) -> np.ndarray:
        """Map each row to the row of the suffix that starts ``steps`` symbols earlier."""
        if steps not in self._known:
            self._known[steps] = self.back(steps // 2).take(
                self.back(steps - steps // 2)
            )
        return self._known[steps]


def merge(
    transforms: Sequence[Transform], depth: int, stride: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Merge BWTs and return the global row indices sorted by their first ``depth`` symbols, plus the LCP array.

    Refines an interleaving of the transforms, without reading the text or re-sorting the suffixes (Holt and McMillan,
    "Merging of multi-string BWTs with applications", 2014). A *block* is a run of rows whose prefixes match so far.
    Each pass buckets rows by their preceding symbols, which extends the sorted prefix length while preserving each
    transform's own order. The pass that separates two adjacent rows determines their LCP.

    A block whose rows all come from one transform is *resolved*: that transform already has their order and LCP values.
    Later passes skip its rows (Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm", 2017).
    Since a block identifies its rows' entire shared prefix, each pass can double the sorted length, advancing by at
    most ``stride`` symbols. An LCP that ends within a pass is rounded down to the start of that pass.
    """
    symbols, src_lcp = (
        np.concatenate([getattr(bwt, name) for bwt in transforms])
        for name in ("symbols", "common")
    )
    src_ids = np.repeat(
        np.arange(len(transforms), dtype=np.int32),
        [len(bwt.symbols) for bwt in transforms],
    )
    size = len(symbols)
    index_bits = len(symbols).bit_length()
    lf_mapping = _LFMapping(transforms)
    stride = stride or depth
    steps = min((63 - index_bits) // 8, stride, depth)

    # Each row's bucket: its leading symbols in the first pass, then its block id, and -1 once it is resolved.
    buckets = np.empty(size, np.int64)
    prefixes = symbols.astype(np.int64)
    for step in range(1, steps):
        prefixes |= symbols.take(lf_mapping.back(step)).astype(np.int64) << 8 * step
    buckets[lf_mapping.back(steps)] = prefixes

    order = np.arange(size)
    lcp = np.full(size, depth, np.int32)
    slots = np.arange(size)
    sorted_len = 0
    while steps and len(slots):
        lf_rows = lf_mapping.back(steps).take(order)
        keys = buckets.take(lf_rows)
        # Pack each row's current position into the low bits, so the sort is stable and the position is recoverable.
        positions = np.flatnonzero(keys >= 0)
        keys = keys.take(positions) << index_bits | positions
        keys.sort()
        positions = keys & (1 << index_bits) - 1
        is_block_start = arrays.changes(
            keys >> index_bits,
            np.cumsum(lcp < sorted_len, dtype=np.int32).take(positions),
        )
        order[slots] = rows = lf_rows.take(positions)

        block_ids = np.cumsum(is_block_start)
        is_mixed = np.zeros(len(rows) + 1, bool)
        is_mixed[block_ids[arrays.changes(src_ids.take(rows)) & ~is_block_start]] = True
        unresolved = is_mixed.take(block_ids)
        block_lcp = np.where(unresolved, depth, src_lcp.take(rows))
        lcp[slots] = np.where(
            is_block_start, np.minimum(lcp.take(slots), sorted_len), block_lcp
        )
        buckets[rows], slots, sorted_len = (
            np.where(unresolved, block_ids, -1),
            slots[unresolved],
            sorted_len + steps,
        )
        steps = min(sorted_len, stride, depth - sorted_len)
    return order, lcp
