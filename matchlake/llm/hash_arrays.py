"""Lookup tables from 64-bit hashes to numeric rows, stored as files that tasks write and workers memory-map.

A table is a folder with one file per hash bucket. Empty buckets also get a file, so a missing file raises an error
instead of looking like a lookup miss. Each file holds the sorted hashes, the distinct rows, and each hash's row index.
Workers on the same machine share the mapped pages, which stay off-heap.

Binary search over a whole file would miss the CPU cache at nearly every step. Each file therefore splits its hash range
into equal-width *slots* and indexes where each one starts, which narrows a search to a few neighbouring hashes. Slots
also allow lossless compression: each hash is stored as its *offset* within the slot, in as few bytes as needed.
"""

import os
import uuid
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs

from matchlake.llm import arrays
from matchlake.llm.parcels import Boxes

_MAX_MAPPED_FILES = 8192
_HASHES_PER_SLOT = 8
_HEADER = np.dtype(
    [
        ("n_hashes", "<i8"),
        ("n_rows", "<i8"),
        ("first", "<u8"),
        ("slot_width", "<u8"),
        ("fullest", "<i8"),
    ]
)


class _BucketFile(NamedTuple):
    """The arrays stored for one bucket. ``fullest`` is the maximum number of hashes in any slot.

    ``offsets`` is a strided view of overlapping 8-byte values. The high bytes belong to subsequent entries and must be
    masked off.
    """

    offsets: np.ndarray
    rows: np.ndarray
    row_numbers: np.ndarray
    slot_bounds: np.ndarray
    first: int
    slot_width: int
    fullest: int

    def search(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's position in the file and a mask of the hashes found. Positions of misses are arbitrary."""
        slots, offsets = _slots_and_offsets(hashes, self.first, self.slot_width)
        slots = np.minimum(slots, len(self.slot_bounds) - 1).view(np.int64)
        low = self.slot_bounds.take(slots)
        high = self.slot_bounds[1:].take(slots, mode="clip").astype(np.int64) - 1
        positions = np.minimum(low, high)
        offset_mask = np.uint64(256 ** _offset_bytes(self.slot_width) - 1)
        for bit in reversed(range((self.fullest - 1).bit_length())):
            candidates = np.minimum(positions + (1 << bit), high)
            positions = np.where(
                self.offsets[candidates] & offset_mask <= offsets, candidates, positions
            )
        return positions, (low <= high) & (
            self.offsets[positions] & offset_mask == offsets
        )


def _n_slots(n_hashes: int) -> int:
    """Return the slot count, which is at least two so that the slot width fits in 64 bits."""
    return n_hashes // _HASHES_PER_SLOT + 2


def _offset_bytes(slot_width: int) -> int:
    return (slot_width.bit_length() + 7) // 8


def _slots_and_offsets(
    hashes: np.ndarray, min_hash: int, slot_width: int
) -> tuple[np.ndarray, np.ndarray]:
    deltas = hashes - np.uint64(min_hash)
    slots = deltas // np.uint64(slot_width)
    return slots, deltas - slots * np.uint64(slot_width)


def mounted_path(folder: str) -> str | None:
    """Return the folder's local filesystem path, or ``None`` if it is in remote storage that requires a client."""
    uri = urlparse(folder)
    return {"": os.path.abspath(folder), "file": uri.path}.get(uri.scheme)


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    local_path = mounted_path(folder)
    return (
        (fs.LocalFileSystem(use_mmap=True), local_path)
        if local_path
        else fs.FileSystem.from_uri(folder)
    )


def write_bucket_file(
    folder: str, bucket_id: int, hashes: np.ndarray, columns: list[np.ndarray]
) -> None:
    """Write one bucket's entries. The write is atomic and idempotent, so task retries are safe."""
    sort_order, hashes = arrays.sort_hashes(hashes)
    rows = np.column_stack(columns).astype("<f8", order="C", copy=False)
    rows = pa.Array.from_buffers(
        pa.binary(8 * len(columns)), len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    encoded = rows.dictionary_encode()
    n_rows = len(encoded.dictionary)
    row_numbers = (
        arrays.as_numpy(encoded.indices)
        .astype(np.min_scalar_type(n_rows))
        .take(sort_order)
    )
    n_slots = _n_slots(len(hashes))
    min_hash, max_hash = hashes[[0, -1]].tolist() if len(hashes) else (0, 0)
    slot_width = (max_hash - min_hash) // n_slots + 1
    slots, offsets = _slots_and_offsets(hashes, min_hash, slot_width)
    slot_sizes = np.bincount(slots.view(np.int64), minlength=n_slots)
    header = np.array(
        [(len(hashes), n_rows, min_hash, slot_width, slot_sizes.max())], _HEADER
    )
    bounds = arrays.lengths_to_bounds(slot_sizes).astype("<u4")
    offsets = (
        offsets.astype("<u8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)[:, : _offset_bytes(slot_width)]
    )
    sections = (
        header,
        arrays.flatten_bytes(encoded.dictionary)[0],
        bounds,
        row_numbers,
        offsets,
        np.zeros(8, np.uint8),
    )

    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/{bucket_id}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as file:
        for section in sections:
            file.write(section.tobytes())
    filesystem.move(temp_path, f"{path}/{bucket_id}")


class HashArrays:
    """A lookup table with ``width`` values per row. Files load lazily: memory-mapped if mounted, otherwise read."""

    def __init__(self, folder: str, buckets: Boxes, width: int):
        (self._system, self._path), self._boxes, self._width = (
            _resolve_filesystem(folder),
            buckets,
            width,
        )
        self._mapped = lru_cache(_MAX_MAPPED_FILES)(self._map)

    def _map(self, bucket_id: int) -> _BucketFile:
        with self._system.open_input_file(f"{self._path}/{bucket_id}") as file:

            def read(dtype: np.dtype | str, count: int) -> np.ndarray:
                return np.frombuffer(
                    file.read_buffer(np.dtype(dtype).itemsize * count), dtype
                )

            n_hashes, n_rows, min_hash, slot_width, max_slot_size = read(_HEADER, 1)[
                0
            ].tolist()
            rows = read("<f8", n_rows * self._width).reshape(n_rows, self._width)
            stride = _offset_bytes(slot_width)
            bounds = read("<u4", _n_slots(n_hashes) + 1)
            row_numbers = read(np.min_scalar_type(n_rows), n_hashes)
            offsets = np.ndarray(
                n_hashes,
                "<u8",
                read(np.uint8, n_hashes * stride + 8),
                strides=(stride,),
            )
        return _BucketFile(
            offsets, rows, row_numbers, bounds, min_hash, slot_width, max_slot_size
        )

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row for each hash, or zeros if it is missing.

        Distinct hashes are looked up in sorted order, so each file is read in one sequential pass.
        """
        unique_hashes, inverse = arrays.distinct_hashes(hashes)
        rows = np.zeros((len(unique_hashes), self._width))
        bucket_ids = self._boxes.of(unique_hashes)
        for start, end in pairwise(
            [*np.flatnonzero(arrays.changes(bucket_ids)).tolist(), len(unique_hashes)]
        ):
            file = self._mapped(int(bucket_ids[start]))
            if len(file.offsets):
                positions, is_found = file.search(unique_hashes[start:end])
                file.rows.take(
                    file.row_numbers.take(positions),
                    axis=0,
                    out=rows[start:end],
                    mode="clip",
                )
                rows[start + np.flatnonzero(~is_found)] = 0
        return rows.take(inverse, axis=0)
