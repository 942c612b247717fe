"""Remove byte spans that occur in an earlier document by merging Burrows-Wheeler transforms (BWTs).

A single corpus-wide merge would shuffle all the data on every pass, so the text is first partitioned into independent
buckets. Each bucket splits its input into shards of a fixed size, regardless of corpus size, and suffix-sorts each
shard once. Merging their BWTs groups identical windows into intervals of rows with a long common prefix (LCP).

Identical windows have the same minimiser, or *anchor*, and therefore the same *origin*: the first section containing
that anchor in the lowest-ID document that has it. A passage whose anchors share an origin is routed whole to that
origin's bucket, so identical windows are always co-located. A window whose anchor occurs in no other document cannot be
a duplicate and need not be shuffled. Anchors are only used for routing; the merged BWTs determine what is removed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm import arrays
from matchlake.llm.arrays import as_numpy
from matchlake.llm.bwt import Transform, merge
from matchlake.llm.parcels import (
    PAYLOAD_SCHEMA,
    Boxes,
    iter_payloads,
    pack,
    deserialize_payloads,
    write_payloads,
    write_shards,
)
from matchlake.llm.repeats import (
    SIZED_PARCELS,
    SPANS,
    TextExtractor,
    Windows,
    already_cut,
    get_doc_ids_at,
    earliest,
    find_minimiser_runs,
    pieces,
    find_repeated_windows,
    rewrite_shards,
    spans_by_text,
)

# 48 bits are enough: anchor hash collisions send slightly more text to the merge but do not affect the result.
_ANCHOR_MASK = np.uint64((1 << 48) - 1)
_BYTES_PER_SECTION = 64 << 10
_TRANSFORMS_PER_BUCKET = 8


@dataclass(frozen=True)
class _DeduplicatedTransforms:
    window: int
    minimiser: int
    box_bytes: int
    part_bytes: int
    lanes: int = 2

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, TextExtractor]:
        data, bounds = arrays.flatten_bytes(texts)
        return (
            data,
            bounds,
            lambda starts, counts: arrays.slice_bytes(
                data, starts, starts + counts + self.window - 1
            ),
        )

    def compare(self, texts: pa.Array) -> Windows:
        """Group identical windows. Duplicate passages from different producers are transformed only once."""
        encoded = texts.dictionary_encode()
        texts, passage_ids = encoded.dictionary, as_numpy(encoded.indices)
        _, bounds, extract_texts = self.read(texts)
        shards = list(
            arrays.blocks(np.diff(bounds), self.box_bytes // _TRANSFORMS_PER_BUCKET)
        )
        transforms = [
            Transform.of(*arrays.flatten_bytes(texts[shard]), self.window)
            for shard in shards
        ]
        order, lcp = merge(transforms, self.window)

        text_starts = bounds[:-1] + np.arange(len(texts))
        suffixes = np.concatenate(
            [
                text_starts[shard.start] + bwt.starts
                for shard, bwt in zip(shards, transforms)
            ]
        )
        interval_ids = np.empty(len(order), np.int64)
        interval_ids[suffixes[order]] = np.cumsum(lcp < self.window)
        counts = arrays.window_counts(bounds, self.window)[passage_ids]

        def extract_window_texts(
            window_indices: np.ndarray, run_lengths: np.ndarray
        ) -> list[bytes]:
            return extract_texts(
                arrays.concat_ranges(bounds[passage_ids], counts)[window_indices],
                run_lengths,
            )

        return Windows(
            counts,
            interval_ids[arrays.concat_ranges(text_starts[passage_ids], counts)],
            extract_window_texts,
        )


@dataclass(frozen=True)
class _AnchorFilter:
    window: int
    span: int

    @property
    def per_byte(self) -> float:
        return 2 / (self.window - self.span + 2)

    def _runs(self, shard: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        data, bounds = arrays.flatten_bytes(shard["text"])
        starts, counts, anchors = find_minimiser_runs(
            data, bounds, self.window, self.span
        )
        sections = (
            starts - bounds[np.searchsorted(bounds, starts, side="right") - 1]
        ) // _BYTES_PER_SECTION
        return (
            starts,
            counts,
            anchors & _ANCHOR_MASK,
            get_doc_ids_at(shard, bounds, starts),
            sections,
        )

    def sightings(self, shard_id: int, shard: pa.RecordBatch) -> pa.RecordBatch:
        """Return one record per distinct anchor in the shard, with its shard-local origin."""
        _, _, anchors, doc_ids, sections = self._runs(shard)
        occurrences = {
            "anchor": anchors,
            "doc": doc_ids,
            "section": sections,
            "shared": np.zeros(len(doc_ids), bool),
        }
        aggregated, group_ids = _aggregate_anchor_occurrences(
            pa.record_batch(occurrences | {"shard": np.full(len(doc_ids), shard_id)})
        )
        return aggregated.filter(arrays.changes(np.maximum.accumulate(group_ids)))

    def passages(
        self, shard_id: int, shard: pa.RecordBatch, shared_anchors: pa.RecordBatch
    ) -> pa.RecordBatch:
        """Return the shard's maximal runs of windows whose anchors are in ``shared_anchors`` and share an origin."""
        starts, counts, anchors, doc_ids, _ = self._runs(shard)
        anchor_indices = pc.index_in(anchors, shared_anchors["anchor"])
        origin_keys = arrays.hash_rows(
            [as_numpy(shared_anchors[name]) for name in ("doc", "section")]
        )
        is_shared = as_numpy(anchor_indices.is_valid())
        origin_keys = origin_keys[as_numpy(anchor_indices.fill_null(0))]
        # The cumulative gap between runs increases exactly at text boundaries, so passages never cross texts.
        run_starts, run_lengths = arrays.find_runs(
            is_shared, origin_keys, starts - arrays.lengths_to_bounds(counts)[:-1]
        )
        ends = (starts + counts)[run_starts + run_lengths - 1] + self.window - 1
        texts = arrays.slice_bytes(
            arrays.flatten_bytes(shard["text"])[0], starts[run_starts], ends
        )
        return pieces(
            shard_id,
            starts[run_starts],
            doc_ids[run_starts],
            origin_keys[run_starts],
            texts,
        )


def _aggregate_anchor_occurrences(
    occurrences: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Annotate each occurrence with its anchor's earliest ``doc, section`` and whether the anchor is ``shared``.

    Also returns anchor group IDs, assigned in order of first appearance.
    """
    group_ids = as_numpy(occurrences["anchor"].dictionary_encode().indices)
    doc_ids = as_numpy(occurrences["doc"])
    min_doc_ids = earliest(group_ids, doc_ids)
    is_shared = np.zeros(len(group_ids), bool)
    is_shared[group_ids[as_numpy(occurrences["shared"]) | (doc_ids > min_doc_ids)]] = (
        True
    )
    sections = np.where(
        doc_ids == min_doc_ids,
        as_numpy(occurrences["section"]),
        np.int64(np.iinfo(np.int16).max),
    )
    origin = {
        "doc": min_doc_ids,
        "section": earliest(group_ids, sections).astype(np.int16),
        "shared": is_shared[group_ids],
    }
    return (
        pa.record_batch(
            {"shard": occurrences["shard"], "anchor": occurrences["anchor"], **origin}
        ),
        group_ids,
    )


def _find_candidate_passages(
    shards: DataFrame, n_bytes: int, shard_bytes: int, anchor_filter: _AnchorFilter
) -> tuple[DataFrame, int]:
    """Return payloads of each shard's candidate duplicate passages, keyed by origin, and their total size in bytes."""
    anchor_buckets = Boxes.holding(n_bytes * anchor_filter.per_byte, shard_bytes // 8)
    shard_buckets = Boxes.holding(n_bytes, shard_bytes)

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard in iter_payloads(batches):
            occurrences = anchor_filter.sightings(shard_id, shard)
            yield anchor_buckets.post(
                occurrences,
                anchor_buckets.of(arrays.hash_rows([as_numpy(occurrences["anchor"])])),
            )

    def find_shared_anchors(bucket: pa.Table) -> pa.Table:
        aggregated, _ = _aggregate_anchor_occurrences(deserialize_payloads(bucket))
        return shard_buckets.reply(
            aggregated.filter(aggregated["shared"]).drop_columns("shared")
        )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            responses = iter_payloads(
                [batch.select(["box", "answers"]).rename_columns(["box", "parcel"])]
            )
            for (shard_id, shard), (_, shared_anchors) in zip(
                iter_payloads([batch]), responses, strict=True
            ):
                candidates = anchor_filter.passages(shard_id, shard, shared_anchors)
                yield pa.record_batch(
                    {
                        "box": [shard_id],
                        "parcel": [pack(candidates)],
                        "n_bytes": [candidates.nbytes],
                    }
                )

    responses_df = anchor_buckets.deliver(
        shards.mapInArrow(emit_anchors, PAYLOAD_SCHEMA)
    ).applyInArrow(find_shared_anchors, PAYLOAD_SCHEMA)
    shared_anchors_df = shard_buckets.replies(responses_df).toDF("box", "answers")
    passages = shards.join(shared_anchors_df.hint("merge"), "box").mapInArrow(
        extract_passages, SIZED_PARCELS
    )
    passages, metrics = write_payloads(passages, n_bytes=F.sum("n_bytes"))
    return passages.select("box", "parcel"), metrics["n_bytes"]


def _remove_byte_ranges(
    shard: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> dict:
    data, bounds = arrays.flatten_bytes(shard["text"])
    is_removed = arrays.interval_mask(len(data), starts, ends)
    retained_bounds = arrays.lengths_to_bounds(~is_removed)[bounds]
    return {
        "doc_id": shard["doc_id"],
        "n_bytes": np.diff(bounds),
        "n_removed": np.diff(bounds - retained_bounds),
        "spans": spans_by_text(is_removed, bounds),
        "kept": arrays.binary_array(data[~is_removed], retained_bounds),
    }


def remove_repeated_bytes(
    documents: DataFrame,
    window: int = 50,
    anchor: int = 32,
    shard_bytes: int = arrays.CHUNK_BYTES,
) -> DataFrame:
    """Remove byte windows that also occur in a document with a lower ID.

    Returns ``doc_id, n_bytes, n_removed, spans, kept`` for each row. Windows are UTF-8 bytes and may split a character,
    so ``kept`` is binary. ``spans`` holds the removed ranges as ``start, end`` byte offsets. Windows are matched on the
    original input and never cross rows. Duplicates within a row or between rows with the same ID are retained, as are
    texts shorter than a window. Null text is returned as empty. The ``anchor`` length only affects shuffle volume.
    """
    if not 0 < anchor < window:
        raise ValueError(
            "an anchor must have at least one byte, and fewer than the window"
        )
    shards, n_bytes = write_shards(documents, shard_bytes)
    passages, passage_bytes = _find_candidate_passages(
        shards, n_bytes, shard_bytes, _AnchorFilter(window, anchor)
    )
    strategy = _DeduplicatedTransforms(
        window, anchor, box_bytes=shard_bytes // 8, part_bytes=shard_bytes // 2
    )
    repeated_windows = find_repeated_windows(
        passages, already_cut, passage_bytes, strategy
    )
    schema = f"doc_id long, n_bytes long, n_removed long, spans {SPANS}, kept binary"
    return rewrite_shards(shards, repeated_windows, window, _remove_byte_ranges, schema)
