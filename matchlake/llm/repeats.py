"""Shared Spark job for both passage deduplication methods: find text windows that also occur in an earlier document.

1. The corpus is written as *shards* of a few megabytes. A shard number and an offset identify any position in any
   row, regardless of the document ids.
2. Each shard is split into *segments*: runs of consecutive windows, with a key that identical windows share.
3. Segments are shuffled into buckets (the ``box`` column) by key, where a comparison strategy finds identical windows.
   Each shard sends the text of duplicate segments only once. A bucket is processed in a few sequential sub-partitions
   (*lanes*) to stay within the CPU cache.
4. Skewed keys are salted across several partitions. Each partition resolves the duplicates it can, and the windows
   that are still the earliest in their partition are reshuffled: first unchanged, which resolves exact copies, and then
   keyed by a longer minimiser, which separates the many contexts of a common phrase. Any remaining skew, such as one
   window repeated many times in a single document, is handled by an aggregation. No hot key overloads a single task.
5. The results are shuffled back to their source shards.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm import arrays
from matchlake.llm.arrays import as_numpy
from matchlake.llm.columns import materialize_step
from matchlake.llm.parcels import (
    PAYLOAD_SCHEMA,
    Boxes,
    iter_payloads,
    pack,
    deserialize_payloads,
    write_payloads,
)
from matchlake.operators.joins import skew_join
from matchlake.operators.rows import union_all

SIZED_PARCELS = f"{PAYLOAD_SCHEMA}, n_bytes long"
SPANS = "array<struct<start: long, end: long>>"

_SLOTS_PER_BOX = 16
_UNITS_PER_PART = 256
_HEAVY_SLOTS_PER_PASS = 500_000
_WINDOWS_PER_PARCEL = 50_000
_BYTES_PER_ROW = 24

Segmenter = Callable[[int, pa.RecordBatch], pa.RecordBatch]
TextExtractor = Callable[[np.ndarray, np.ndarray], list[bytes]]


@dataclass(frozen=True)
class Windows:
    """The windows of a batch of segments, in order: the count per segment and a group id shared by identical windows.

    ``texts`` extracts the text of window runs, given each run's first window index and length.
    """

    counts: np.ndarray
    groups: np.ndarray
    texts: TextExtractor


class ComparisonStrategy(Protocol):
    """Strategy for comparing segment windows within a bucket, which should hold about ``box_bytes`` of text.

    Keys with more than ``part_bytes`` of text are split into partitions of that size.
    """

    window: int
    minimiser: int
    lanes: int
    box_bytes: int
    part_bytes: int

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, TextExtractor]:
        """Return the texts as symbols, their bounds, and a text extractor taking start offsets and window counts."""

    def compare(self, texts: pa.Array) -> Windows:
        """Group the identical windows in one lane's segments, which are already deduplicated per source."""


def estimate_replication_factor(window: int, minimiser: int) -> float:
    """Estimate how many times each symbol is shuffled, from the mean number of windows that share a minimiser."""
    return 1 + (window - 1) / ((window - minimiser + 2) / 2)


def _reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def find_minimiser_runs(
    symbols: np.ndarray, bounds: np.ndarray, window: int, minimiser: int
) -> tuple[np.ndarray, ...]:
    """Return the start, window count and hash of each run of consecutive windows in a text that share a minimiser.

    A window's minimiser is the minimum hash of its n-grams of length ``minimiser``, so identical windows share it.
    """
    min_hashes = np.zeros(len(symbols), np.uint64)
    for start in range(0, len(symbols) - window + 1, arrays.CACHE_BLOCK):
        block = (
            symbols[start : start + arrays.CACHE_BLOCK + window - 1].astype(np.uint64)
            + 1
        )
        hashes = arrays.mix64(
            _reduce_sliding_windows(
                block,
                minimiser,
                lambda left, right: arrays.mix64(arrays.mix64(left) + right),
            )
        )
        block = _reduce_sliding_windows(hashes, window - minimiser + 1, np.minimum)
        min_hashes[start : start + len(block)] = block
    is_window_start = arrays.interval_mask(
        len(symbols), bounds[:-1], bounds[:-1] + arrays.window_counts(bounds, window)
    )
    starts, counts = arrays.find_runs(is_window_start, min_hashes)
    return starts, counts, min_hashes[starts]


def get_doc_ids_at(
    shard: pa.RecordBatch, bounds: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the document id at each position in a shard. Null ids map to the maximum int64 value."""
    ids = as_numpy(shard["doc_id"].fill_null(np.iinfo(np.int64).max))
    return ids[np.searchsorted(bounds, positions, side="right") - 1]


def pieces(
    shard: int | np.ndarray,
    start: np.ndarray,
    doc: np.ndarray,
    key: np.ndarray,
    text: list,
) -> pa.RecordBatch:
    """Build a batch of segments from their shard, first window offset in that shard, document id, key and text."""
    location = {
        "shard": np.full(len(start), shard, np.int64),
        "start": start.astype(np.int32),
        "doc": doc,
    }
    return pa.record_batch(
        {
            **location,
            "key": arrays.hash_rows([key]),
            "text": pa.array(text, pa.binary()),
        }
    )


def already_cut(_: int, records: pa.RecordBatch) -> pa.RecordBatch:
    """Return the records unchanged. This is the segmenter for payloads that already contain segments."""
    return records


def _make_minimiser_segmenter(
    strategy: ComparisonStrategy, minimiser: int
) -> Segmenter:
    """Build a segmenter that splits segments into runs of windows sharing a minimiser of the given length."""

    def split_segments(_: int, segments: pa.RecordBatch) -> pa.RecordBatch:
        symbols, bounds, extract_texts = strategy.read(segments["text"])
        starts, counts, keys = find_minimiser_runs(
            symbols, bounds, strategy.window, minimiser
        )
        parent_idx = np.searchsorted(bounds, starts, side="right") - 1
        shards, parent_starts, doc_ids = (
            as_numpy(segments[name])[parent_idx] for name in ("shard", "start", "doc")
        )
        return pieces(
            shards,
            parent_starts + starts - bounds[parent_idx],
            doc_ids,
            keys,
            extract_texts(starts, counts),
        )

    return split_segments


class _PartitionPlan(NamedTuple):
    """Maps segments to buckets. Load is measured per hash *slot*, several per bucket, so salting affects few other keys.

    Each pass processes the segments in a range of ``slots``. ``heavy`` lists the skewed slots in order, and ``bounds``
    delimits the extra buckets that each one is salted across.
    """

    slots: range
    heavy: np.ndarray
    bounds: np.ndarray

    def _slots_of(self, segments: pa.RecordBatch) -> np.ndarray:
        return Boxes(int(self.bounds[0]) * _SLOTS_PER_BOX).of(as_numpy(segments["key"]))

    def taken(self, segments: pa.RecordBatch) -> pa.RecordBatch:
        slots = self._slots_of(segments)
        return segments.filter((slots >= self.slots.start) & (slots < self.slots.stop))

    def boxes_of(self, segments: pa.RecordBatch, salts: np.ndarray) -> np.ndarray:
        slots = self._slots_of(segments)
        bucket_ids = slots // _SLOTS_PER_BOX
        is_skewed = np.isin(slots, self.heavy)
        split_idx = np.searchsorted(self.heavy, slots[is_skewed])
        bucket_ids[is_skewed] = (
            self.bounds[split_idx]
            + salts[is_skewed].view(np.int64) % np.diff(self.bounds)[split_idx]
        )
        return bucket_ids


def _plan_splits(
    payloads_df: DataFrame, segmenter: Segmenter, buckets: Boxes, part_bytes: int
) -> Iterator[_PartitionPlan]:
    """Estimate each slot's size and yield plans that split the skewed slots, one per pass to bound the plan size.

    Sizes are stochastically rounded to whole units. The sums stay unbiased, and most sizes round to zero and are dropped.
    """
    slots = Boxes(buckets.count * _SLOTS_PER_BOX)

    def estimate_slot_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source_id, records in iter_payloads(batches):
            segments = segmenter(source_id, records)
            text_ids = as_numpy(segments["text"].dictionary_encode().indices)
            doc_ids = as_numpy(segments["doc"])
            sizes = _BYTES_PER_ROW + as_numpy(pc.binary_length(segments["text"])) * (
                doc_ids == earliest(text_ids, doc_ids)
            )
            slot_ids, inverse = np.unique(
                slots.of(as_numpy(segments["key"])), return_inverse=True
            )
            rounding_noise = np.random.default_rng(segments.nbytes).random(
                len(slot_ids)
            )
            units = (
                np.bincount(inverse, sizes) * _UNITS_PER_PART / part_bytes
                + rounding_noise
            ).astype(np.int64)
            yield pa.record_batch({"slot": slot_ids, "units": units}).filter(units > 0)

    sizes_by_slot = payloads_df.mapInArrow(
        estimate_slot_sizes, "slot long, units long"
    ).groupBy("slot")
    skewed_df = sizes_by_slot.agg(
        F.ceil(F.sum("units") / _UNITS_PER_PART).alias("parts")
    ).filter(F.col("parts") > 1)
    skewed_df = materialize_step(skewed_df)
    start_slot = 0
    while start_slot < slots.count:
        page = (
            skewed_df.filter(F.col("slot") >= start_slot)
            .orderBy("slot")
            .limit(_HEAVY_SLOTS_PER_PASS)
            .toArrow()
        )
        skewed_slots = as_numpy(page["slot"])
        end_slot = (
            int(skewed_slots[-1]) + 1
            if len(skewed_slots) == _HEAVY_SLOTS_PER_PASS
            else slots.count
        )
        yield _PartitionPlan(
            range(start_slot, end_slot),
            skewed_slots,
            buckets.count + arrays.lengths_to_bounds(as_numpy(page["parts"])),
        )
        start_slot = end_slot


def earliest(groups: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the minimum document id in each row's group."""
    min_doc_ids = np.full(groups.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, groups, doc_ids)
    return min_doc_ids[groups]


def _build_unresolved_segments(
    segments: pa.RecordBatch, window_counts: np.ndarray
) -> pa.Table:
    """Serialize segments into payloads, chunked by window count, and record each chunk's size in bytes."""
    chunks = [
        segments[block] for block in arrays.blocks(window_counts, _WINDOWS_PER_PARCEL)
    ]
    schema = pa.schema({"parcel": pa.binary(), "n_bytes": pa.int64()})
    return pa.table(
        [list(map(pack, chunks)), [chunk.nbytes for chunk in chunks]], schema=schema
    )


def _judge(
    segments: pa.RecordBatch, strategy: ComparisonStrategy, split_id: int
) -> pa.Table:
    """Return the runs of duplicate windows in a lane, plus the unresolved runs if it is salted (``split_id`` > 0)."""
    shards, starts, doc_ids = (
        as_numpy(segments[name]) for name in ("shard", "start", "doc")
    )
    is_original = as_numpy(segments["content"].is_valid())
    original_idx = np.cumsum(is_original) - 1
    windows = strategy.compare(segments["content"].drop_null())

    # A copy of a segment in a later document is a full duplicate. Other segments are compared window by window.
    is_later_copy = doc_ids > doc_ids[is_original][original_idx]
    counts = np.where(is_later_copy, 0, windows.counts[original_idx])
    row_idx = arrays.parent_indices(arrays.lengths_to_bounds(counts))
    positions = arrays.concat_ranges(starts, counts)
    window_idx = arrays.concat_ranges(
        arrays.lengths_to_bounds(windows.counts)[original_idx], counts
    )
    is_duplicate = doc_ids[row_idx] > earliest(
        windows.groups[window_idx], doc_ids[row_idx]
    )
    run_starts, lengths = arrays.find_runs(is_duplicate, row_idx)
    duplicate_runs = {
        "box": np.concatenate([shards[is_later_copy], shards[row_idx[run_starts]]]),
        "start": np.concatenate([starts[is_later_copy], positions[run_starts]]),
        "n_windows": np.concatenate(
            [windows.counts[original_idx[is_later_copy]], lengths]
        ),
    }
    run_starts, lengths = arrays.find_runs(
        ~is_duplicate & (split_id > 0), row_idx, positions // _WINDOWS_PER_PARCEL
    )
    texts = windows.texts(window_idx[run_starts], lengths) if split_id else []
    row_idx = row_idx[run_starts]
    unresolved = pieces(
        shards[row_idx],
        positions[run_starts],
        doc_ids[row_idx],
        np.full(len(row_idx), split_id),
        texts,
    )
    return pa.concat_tables(
        [pa.table(duplicate_runs), _build_unresolved_segments(unresolved, lengths)],
        promote_options="default",
    )


def _compare(
    payloads_df: DataFrame,
    segmenter: Segmenter,
    strategy: ComparisonStrategy,
    plan: _PartitionPlan,
) -> tuple[DataFrame, int]:
    """Shuffle segments into buckets and write the ``_judge`` results. Return them with the unresolved byte count."""
    all_buckets = Boxes(int(plan.bounds[-1]))
    broadcast_plan = payloads_df.sparkSession.sparkContext.broadcast(tuple(plan))

    def partition_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_plan = _PartitionPlan(*broadcast_plan.value)
        for source_id, records in iter_payloads(batches):
            segments = local_plan.taken(segmenter(source_id, records))
            if not len(segments):
                continue
            text_ids = as_numpy(segments["text"].dictionary_encode().indices)
            salts = arrays.hash_rows([text_ids, as_numpy(segments["shard"])])
            bucket_ids = local_plan.boxes_of(segments, salts)
            lane_ids = (as_numpy(segments["key"]) % strategy.lanes).astype(np.int8)
            global_lane_ids = bucket_ids * strategy.lanes + lane_ids
            order = np.lexsort([as_numpy(segments["doc"]), text_ids, global_lane_ids])
            contents = segments["text"].take(
                pa.array(
                    order, mask=~arrays.changes(global_lane_ids[order], text_ids[order])
                )
            )
            rows = (
                segments.select(["shard", "start", "doc"])
                .append_column("lane", pa.array(lane_ids))
                .take(order)
            )
            yield all_buckets.post(
                rows.append_column("content", contents), bucket_ids[order]
            )

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        split_id = np.searchsorted(
            _PartitionPlan(*broadcast_plan.value).bounds,
            bucket["box"][0].as_py(),
            side="right",
        )
        segments = deserialize_payloads(bucket)
        lanes = (
            segments.filter(pc.equal(segments["lane"], lane_id))
            for lane_id in segments["lane"].unique()
        )
        return pa.concat_tables(
            _judge(lane, strategy, split_id) for lane in lanes
        ).combine_chunks()

    schema = "box long, start long, n_windows long, parcel binary, n_bytes long"
    results_df = all_buckets.deliver(
        payloads_df.mapInArrow(partition_segments, PAYLOAD_SCHEMA)
    ).applyInArrow(find_bucket_duplicates, schema)
    results_df, metrics = write_payloads(results_df, n_bytes=F.sum("n_bytes"))
    return results_df, metrics["n_bytes"]


def _reduce_singly(payloads_df: DataFrame, strategy: ComparisonStrategy) -> DataFrame:
    """Find duplicates using the minimum document id per window text. Partial aggregation collapses repeats per task."""

    def explode_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, segments in iter_payloads(batches):
            _, bounds, extract_texts = strategy.read(segments["text"])
            counts = arrays.window_counts(bounds, strategy.window)
            shards, doc_ids = (
                np.repeat(as_numpy(segments[name]), counts) for name in ("shard", "doc")
            )
            starts = arrays.concat_ranges(as_numpy(segments["start"]), counts)
            texts = extract_texts(
                arrays.concat_ranges(bounds[:-1], counts), np.ones(len(starts), int)
            )
            yield pa.record_batch(
                {"box": shards, "start": starts, "doc": doc_ids, "text": texts}
            )

    windows_df = payloads_df.mapInArrow(
        explode_windows, "box long, start long, doc long, text binary"
    )
    with_earliest_df = skew_join(
        windows_df,
        windows_df.groupBy("text").agg(F.min("doc").alias("earliest")),
        "text",
    )
    return with_earliest_df.filter(F.col("doc") > F.col("earliest")).select(
        "box", "start", F.lit(1).alias("n_windows")
    )


def find_repeated_windows(
    payloads_df: DataFrame,
    segmenter: Segmenter,
    n_bytes: float,
    strategy: ComparisonStrategy,
) -> DataFrame:
    """Return ``box, start, n_windows``: each shard's runs of windows that also occur in a document with a smaller id.

    ``segmenter`` splits each payload in ``payloads_df`` into segments, which total about ``n_bytes`` of text.
    """
    long_minimiser = (strategy.minimiser + 2 * strategy.window) // 3
    duplicate_dfs = []
    for round_segmenter, replication in (
        (segmenter, 1),
        (already_cut, 1),
        (
            _make_minimiser_segmenter(strategy, long_minimiser),
            estimate_replication_factor(strategy.window, long_minimiser),
        ),
    ):
        plans = _plan_splits(
            payloads_df,
            round_segmenter,
            Boxes.holding(n_bytes * replication, strategy.box_bytes),
            strategy.part_bytes,
        )
        pass_dfs, unresolved_bytes = zip(
            *(_compare(payloads_df, round_segmenter, strategy, plan) for plan in plans),
            strict=True,
        )
        results_df = union_all(pass_dfs)
        n_bytes = sum(unresolved_bytes)
        duplicate_dfs.append(
            results_df.filter(F.isnotnull("start")).select("box", "start", "n_windows")
        )
        if not n_bytes:
            return union_all(duplicate_dfs)
        payloads_df = results_df.filter(F.isnotnull("n_bytes")).select("box", "parcel")
    return union_all([*duplicate_dfs, _reduce_singly(payloads_df, strategy)])


def rewrite_shards(
    shards_df: DataFrame,
    duplicates_df: DataFrame,
    window: int,
    rewrite: Callable[..., dict],
    schema: str,
) -> DataFrame:
    """Call ``rewrite`` on each shard with the start and end offsets of its duplicate spans, and return its columns."""

    def rewrite_shard(shard: pa.Table, runs: pa.Table) -> pa.Table:
        starts = as_numpy(runs["start"])
        return pa.table(
            rewrite(
                deserialize_payloads(shard),
                starts,
                starts + as_numpy(runs["n_windows"]) + window - 1,
            )
        )

    return (
        shards_df.groupBy("box")
        .cogroup(duplicates_df.groupBy("box"))
        .applyInArrow(rewrite_shard, schema)
    )


def spans_by_text(is_removed: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return the ``start, end`` offsets of the maximal runs of removed positions in each text."""
    starts, lengths = arrays.find_runs(is_removed, arrays.parent_indices(bounds))
    relative_starts = starts - bounds[np.searchsorted(bounds, starts, side="right") - 1]
    spans = pa.StructArray.from_arrays(
        [relative_starts, relative_starts + lengths], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, bounds).astype(np.int32), spans
    )
