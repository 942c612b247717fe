"""Find string pairs at edit distance 1 within a single task by scanning sorted lists.

Each query string scans a list and fills the edit distance matrix against each candidate, one row per candidate
character. Only the three cells around the diagonal can be below two, so only this *band* is stored for each row. A
candidate reuses the bands of its common prefix with the previous candidate. Once every cell in a band exceeds one edit,
all candidates with that prefix are pruned.

The scans are vectorized: all queries advance one character at a time, so each step is a few array operations.
"""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchlake.llm.arrays import (
    as_numpy,
    lengths_to_bounds,
    flatten_bytes,
    parent_indices,
    concat_ranges,
    stable_argsort,
)

_NO_LETTER = -1
_DISTANCE_CAP = 2

# A band is encoded as its index in this list.
_BAND_STATES = list(product(range(_DISTANCE_CAP + 1), repeat=3))
_BAND_CELLS = np.array(_BAND_STATES, np.uint8)
_INITIAL_STATE = _BAND_STATES.index((1, 0, 1))
_DEAD_STATE = _BAND_STATES.index((_DISTANCE_CAP,) * 3)


def _compute_next_state(band: tuple[int, ...], mismatches: tuple[int, ...]) -> int:
    """Apply the edit distance recurrence to a band, given per-cell mismatch flags for the candidate's next character."""
    cells = [_DISTANCE_CAP]
    for diagonal, above, cost in zip(
        band, (*band[1:], _DISTANCE_CAP), mismatches, strict=True
    ):
        cells.append(min(diagonal + cost, above + 1, cells[-1] + 1, _DISTANCE_CAP))
    return _BAND_STATES.index(tuple(cells[1:]))


_TRANSITION_TABLE = np.array(
    [
        _compute_next_state(*transition)
        for transition in product(_BAND_STATES, product((0, 1), repeat=3))
    ],
    np.uint8,
)


class Matches(NamedTuple):
    """Matching index pairs. ``appended`` flags pairs where ``entry`` is ``scanner`` plus one trailing character."""

    scanner: np.ndarray
    entry: np.ndarray
    appended: np.ndarray


class SortedLists:
    """Concatenated sorted lists of distinct, non-empty strings. ``is_list_start`` flags the first string of each list."""

    def __init__(self, strings: pa.Array, is_list_start: np.ndarray):
        self.lengths = as_numpy(pc.utf8_length(strings)).astype(np.int64)
        self._list_start = np.maximum.accumulate(
            np.arange(len(is_list_start)) * is_list_start
        )
        # Pad each string with two sentinels so a band can read past either end.
        self._bounds = lengths_to_bounds(self.lengths + 2)
        self._letters = np.full(self._bounds[-1], _NO_LETTER, np.int32)
        code_points = flatten_bytes(strings)[0].tobytes().decode().encode("utf-32-le")
        self._letters[concat_ranges(self._bounds[:-1], self.lengths)] = np.frombuffer(
            code_points, np.int32
        )

        string_idx = parent_indices(self._bounds)
        depth = np.arange(len(string_idx)) - self._bounds[string_idx]
        self._shared = self._shared_prefixes(string_idx, depth, is_list_start)
        self._skip = self._range_ends(string_idx, depth)

    def _shared_prefixes(
        self, string_idx: np.ndarray, depth: np.ndarray, is_list_start: np.ndarray
    ) -> np.ndarray:
        """Return each string's common prefix length with the previous one; -1 at list starts and after the last string."""
        prev_chars = self._letters[self._bounds[np.maximum(string_idx - 1, 0)] + depth]
        is_equal = (self._letters == prev_chars) & (prev_chars != _NO_LETTER)
        prefix_lengths = np.minimum.reduceat(
            np.where(is_equal, len(depth), depth), self._bounds[:-1]
        )
        return np.append(np.where(is_list_start, -1, prefix_lengths), -1)

    def _range_ends(self, string_idx: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """Build skip pointers: for each character that ends a new prefix, the index of the next string without it.

        Ranges of equal-length prefixes do not overlap, so their starts and ends pair up in order.
        """
        is_char = self._letters != _NO_LETTER
        first_positions, last_positions = (
            np.flatnonzero(is_char & (depth >= self._shared[string_idx + step]))
            for step in (0, 1)
        )
        ends = np.zeros(len(string_idx), np.int64)
        ends[first_positions[stable_argsort(depth[first_positions])]] = (
            string_idx[last_positions[stable_argsort(depth[last_positions])]] + 1
        )
        return ends

    def scan(self, query_idx: np.ndarray) -> Iterator[Matches]:
        """Yield each query's matches in its own list. Candidates must be the query's length or one character longer."""
        chars, starts = self._letters, self._bounds
        bands = np.full(len(chars), _INITIAL_STATE, np.uint8)
        candidate_idx = self._list_start[query_idx]
        depth = np.zeros(len(query_idx), np.int64)
        while len(query_idx):
            query_pos = starts[query_idx] + depth
            candidate_pos = starts[candidate_idx] + depth
            candidate_char = chars[candidate_pos]
            prev_band = bands[query_pos]
            transition_idx = prev_band
            for offset in (-1, 0, 1):
                transition_idx = transition_idx * 2 + (
                    chars[query_pos + offset] != candidate_char
                )
            bands[query_pos + 1] = band = _TRANSITION_TABLE[transition_idx]

            is_last_char = chars[candidate_pos + 1] == _NO_LETTER
            completed_idx = np.flatnonzero(is_last_char)
            is_longer = chars[query_pos[completed_idx]] == _NO_LETTER
            is_match = _BAND_CELLS[band[completed_idx], 1 - is_longer] == 1
            if len(hits := completed_idx[is_match]):
                yield Matches(
                    query_idx[hits],
                    candidate_idx[hits],
                    is_longer[is_match] & (prev_band[hits] == _INITIAL_STATE),
                )

            is_pruned = band == _DEAD_STATE
            candidate_idx = np.where(
                is_pruned, self._skip[candidate_pos], candidate_idx + is_last_char
            )
            depth = np.where(
                is_pruned | is_last_char, self._shared[candidate_idx], depth + 1
            )
            is_active = depth >= 0
            query_idx = query_idx[is_active]
            candidate_idx = candidate_idx[is_active]
            depth = depth[is_active]
