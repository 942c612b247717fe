"""Remove word sequences that occur in an earlier document using super-k-mer partitioning.

Identical word windows have the same minimiser, so it serves as the partition key. Adjacent windows usually share a
minimiser too and are shuffled as one string, a super-k-mer. This shuffles about three copies of the text instead of one
per word in a window (Li et al., "Memory efficient minimum substring partitioning", 2013). Each bucket sorts its windows
and compares them word by word, so hash collisions cannot affect what is removed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matchlake.llm import arrays
from matchlake.llm.parcels import write_shards
from matchlake.llm.repeats import (
    SPANS,
    TextExtractor,
    Windows,
    estimate_replication_factor,
    get_doc_ids_at,
    find_minimiser_runs,
    pieces,
    find_repeated_windows,
    rewrite_shards,
    spans_by_text,
)


@dataclass(frozen=True)
class _SuperKmers:
    window: int
    minimiser: int
    box_bytes: int
    part_bytes: int
    lanes: int = 8

    def cut(self, shard_id: int, shard: pa.RecordBatch) -> pa.RecordBatch:
        hashes, bounds, extract_texts = self.read(shard["text"])
        starts, counts, keys = find_minimiser_runs(
            hashes, bounds, self.window, self.minimiser
        )
        return pieces(
            shard_id,
            starts,
            get_doc_ids_at(shard, bounds, starts),
            keys,
            extract_texts(starts, counts),
        )

    def _texts(
        self, words: pa.Array, starts: np.ndarray, counts: np.ndarray
    ) -> list[bytes]:
        data, offsets = arrays.space_terminated_bytes(words)
        return arrays.slice_bytes(
            data, offsets[starts], offsets[starts + counts + self.window - 1] - 1
        )

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, TextExtractor]:
        words, bounds = arrays.split_words(texts)
        return arrays.hash_strings(words), bounds, partial(self._texts, words)

    def compare(self, texts: pa.Array) -> Windows:
        words, bounds = arrays.split_words(texts)
        word_ids = arrays.as_numpy(words.dictionary_encode().indices)
        counts = arrays.window_counts(bounds, self.window)
        starts = arrays.concat_ranges(bounds[:-1], counts)
        order, is_group_start = arrays.group_equal_rows(
            [word_ids[i:][starts] for i in range(self.window)]
        )
        group_ids = np.empty(len(starts), np.int64)
        group_ids[order] = np.cumsum(is_group_start)
        return Windows(
            counts,
            group_ids,
            lambda indices, run_lengths: self._texts(
                words, starts[indices], run_lengths
            ),
        )


def _remove_word_ranges(
    shard: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> dict:
    words, bounds = arrays.split_words(shard["text"])
    is_removed = arrays.interval_mask(len(words), starts, ends)
    retained_words = pa.ListArray.from_arrays(
        arrays.lengths_to_bounds(~is_removed)[bounds].astype(np.int32),
        words.filter(~is_removed),
    )
    return {
        "doc_id": shard["doc_id"],
        "n_words": np.diff(bounds),
        "n_removed": arrays.sums(is_removed, bounds),
        "spans": spans_by_text(is_removed, bounds),
        "text": pc.binary_join(retained_words, " "),
    }


def remove_repeated_words(
    documents: DataFrame,
    window: int = 13,
    minimiser: int = 3,
    shard_bytes: int = arrays.CHUNK_BYTES,
) -> DataFrame:
    """Remove word windows that also occur in a document with a lower ID.

    Returns ``doc_id, n_words, n_removed, spans, text`` for each row. ``text`` is the remaining words joined by single
    spaces, and ``spans`` holds the removed ranges as ``start, end`` word offsets. Windows are matched on the original
    input. Duplicates within a row or between rows with the same ID are retained, as are texts shorter than a window.
    Null text is returned as empty. A longer ``minimiser`` reduces skew from common phrases but shuffles more data.
    """
    if not 0 < minimiser < window:
        raise ValueError(
            "the minimiser must have at least one word, and fewer than the window"
        )
    strategy = _SuperKmers(
        window, minimiser, box_bytes=2 * shard_bytes, part_bytes=2 * shard_bytes
    )
    shards, n_bytes = write_shards(documents, shard_bytes)
    repeated_windows = find_repeated_windows(
        shards,
        strategy.cut,
        n_bytes * estimate_replication_factor(window, minimiser),
        strategy,
    )
    schema = f"doc_id long, n_words long, n_removed long, spans {SPANS}, text string"
    return rewrite_shards(shards, repeated_windows, window, _remove_word_ranges, schema)
