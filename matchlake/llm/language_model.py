"""Text scoring with an n-gram model using interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

A text's tokens are its ASCII-lowercased words plus one end token. Spark counts the highest-order n-grams and derives
each lower order from the one above. Counts are grouped by the hash of the whole n-gram and pre-aggregated before the
shuffle, so frequent words and contexts do not become hot keys. The model is a folder of sorted hash arrays that workers
memory-map, in full if it fits on one machine and by hash range otherwise. Only a few statistics per order are collected
to the driver.

N-grams take more space than their source text. A large corpus is therefore counted in passes over hash ranges, so only
one pass's shuffle data is on disk at a time. Each pass's counts are deleted as soon as they are written to the model.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm import arrays
from matchlake.llm.arrays import as_numpy
from matchlake.llm.columns import select_texts
from matchlake.llm.hash_arrays import write_bucket_file
from matchlake.llm.lookups import (
    MOST_MAPPED_BYTES,
    Lookup,
    LookupTable,
    attach_lookups,
    map_with_lookups,
)
from matchlake.llm.parcels import (
    PAYLOAD_SCHEMA,
    Boxes,
    iter_payloads,
    pack,
    concat_record_batches,
    deserialize_payloads,
    write_payloads,
)
from matchlake.operators.rows import total, union_all
from matchlake.sources.files import HadoopFileSystem
from matchlake.sources.scratch import temporary_steps

# Version of the word hashing scheme and file layout. Models with a different version must be retrained.
_FORMAT = 3

# Reserved hashes for the start marker and the end token.
_MARKS = np.array([0, 1], np.uint64)
_UNKNOWN_ID, _START_ID, _FIRST_WORD_ID = 0, 1, 2

# Each context tracks the sum of its successors' counts, and how many successors have a count of 1, 2, and 3 or more.
_FOLLOWERS = ("once", "twice", "more")
_COUNTS_OF_COUNTS = ("n1", "n2", "n3", "n4")
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_NGRAMS_PER_WORD = 8
_FIGURES = ("tokens", "types", *_COUNTS_OF_COUNTS)

# Each pass scans the full input, so the pass count is capped and the pass size grows with the corpus instead.
_MOST_PASSES = 4
_BOXES_PER_PASS = 128

_ColumnBuilder = Callable[[int, pa.RecordBatch], list[np.ndarray]]


@dataclass(frozen=True)
class _ModelMetadata:
    """Model metadata stored alongside the hash arrays.

    ``boxes`` lists the bucket count of the vocabulary, then of each n-gram order. ``root_total`` is the sum of
    successor counts for the empty context, and ``root_freed`` is the mass that discounting removes from that sum.
    """

    n_tokens: int
    n_words: int
    boxes: list[int]
    root_total: int
    root_freed: float


def _tokenize(texts: pa.Array, lead: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, the texts encoded as indices into them, and each text's bounds.

    Each text is left-padded with ``lead`` start markers. The start marker has index 0 and does not count as a token.
    """
    hashes, word_bounds = arrays.hash_words(pc.ascii_lower(texts))
    unique_hashes, inverse = arrays.distinct_hashes(hashes)
    bounds = arrays.lengths_to_bounds(np.diff(word_bounds) + lead + 1)
    indices = np.zeros(bounds[-1], np.int64)
    indices[arrays.concat_ranges(bounds[:-1] + lead, np.diff(word_bounds))] = (
        inverse + len(_MARKS)
    )
    indices[bounds[1:] - 1] = 1
    return np.append(_MARKS, unique_hashes), indices, bounds


def _vocabulary_table(folder: str, boxes: Boxes) -> LookupTable:
    return LookupTable(
        folder,
        boxes,
        2,
        lambda chunk, _: arrays.hash_rows([_tokenize(chunk["text"], 0)[0]]),
    )


def _ids_and_counts(
    vocabulary: Lookup, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    ids, counts = vocabulary(arrays.hash_rows([hashes])).T
    return np.append(_START_ID, ids[1:]).astype(np.uint64), counts


def _keys(records: pa.RecordBatch) -> list[np.ndarray]:
    return [
        as_numpy(records[name])
        for name in records.column_names
        if name.startswith("word")
    ]


def _to_record_batch(
    keys: Iterable[np.ndarray], **value_columns: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {f"word{i}": key for i, key in enumerate(keys)} | value_columns
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(~counts.max(initial=0)))


def _sum_by_key(records: pa.RecordBatch) -> pa.RecordBatch:
    keys = _keys(records)
    sort_order, is_group_start = arrays.group_equal_rows(keys)
    bounds = np.append(np.flatnonzero(is_group_start), len(sort_order))
    sums = {
        name: _downcast_counts(
            arrays.sums(as_numpy(records[name]).take(sort_order), bounds)
        )
        for name in records.column_names[len(keys) :]
    }
    first_indices = sort_order.take(bounds[:-1])
    return _to_record_batch((key.take(first_indices) for key in keys), **sums)


def _count(
    source: DataFrame, extract: Callable, boxes: Boxes, part: range
) -> tuple[DataFrame, dict[str, int]]:
    """Sum the records that ``extract`` yields by key, and materialize one payload per bucket in the range ``part``.

    Also return count statistics: the sum (``tokens``), the number of positive counts (``types``), and the
    counts-of-counts for 1 to 4.
    """
    pass_buckets = Boxes(len(part))

    def get_relative_bucket_ids(records: pa.RecordBatch) -> np.ndarray:
        return boxes.of(arrays.hash_rows(_keys(records))) - part.start

    def filter_to_range(records: pa.RecordBatch) -> pa.RecordBatch:
        bucket_ids = get_relative_bucket_ids(records)
        return records.filter((bucket_ids >= 0) & (bucket_ids < pass_buckets.count))

    def combine(records: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        records = _sum_by_key(records)
        return records, get_relative_bucket_ids(records)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extracted = (
            map(filter_to_range, extract(batches))
            if pass_buckets.count < boxes.count
            else extract(batches)
        )
        for batch_group in batched(
            filter(len, extracted), round(boxes.count / pass_buckets.count)
        ):
            yield pass_buckets.post(*combine(concat_record_batches(batch_group)))

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        records = _sum_by_key(deserialize_payloads(bucket))
        counts = as_numpy(records["count"])
        stats = [
            counts.sum(),
            np.count_nonzero(counts),
            *np.bincount(np.minimum(counts, 5), minlength=5)[1:5],
        ]
        row = {
            "box": part[bucket["box"][0].as_py()],
            "parcel": pack(records),
            **dict(zip(_FIGURES, stats, strict=True)),
        }
        return pa.Table.from_pylist([row])

    schema = ", ".join([PAYLOAD_SCHEMA, *(f"{name} long" for name in _FIGURES)])
    summed = pass_buckets.deliver(
        source.mapInArrow(pre_aggregate, PAYLOAD_SCHEMA), combine
    ).applyInArrow(aggregate_bucket, schema)
    counted, totals = write_payloads(
        summed, fullest=F.max("types"), **{name: F.sum(name) for name in _FIGURES}
    )
    return counted.select("box", "parcel"), totals


def _store(
    counted: DataFrame, folder: str, part: range, columns: _ColumnBuilder
) -> None:
    """Write one hash array file per bucket on the executors, including empty buckets."""

    def write_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket_id, records in iter_payloads(batches):
            write_bucket_file(
                folder,
                bucket_id,
                arrays.hash_rows(_keys(records)),
                columns(bucket_id, records),
            )
            yield pa.record_batch({"box": [bucket_id]})

    def write_empty_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket_id in batch["box"].to_pylist():
                write_bucket_file(
                    folder, bucket_id, np.zeros(0, np.uint64), [np.zeros(0)]
                )
            yield batch

    if counted.mapInArrow(write_buckets, "box long").count() < len(part):
        empty_buckets = (
            counted.sparkSession.range(part.start, part.stop)
            .toDF("box")
            .join(counted, "box", "anti")
        )
        empty_buckets.mapInArrow(write_empty_buckets, "box long").count()


@contextmanager
def _count_in_passes(
    source: DataFrame, extract: Callable, boxes: Boxes, n_passes: int
) -> Iterator[tuple[DataFrame, dict[str, int], Callable[[str, _ColumnBuilder], None]]]:
    """Run ``_count`` over all buckets and yield the counts, their statistics, and a writer function.

    The writer saves the counts as a folder of hash arrays and deletes the intermediate data, so the counts cannot be
    read afterwards.
    """
    with ExitStack() as stack:
        passes, pass_stats = [], []
        for bounds in pairwise(
            boxes.count * i // n_passes for i in range(n_passes + 1)
        ):
            pass_stack = stack.enter_context(ExitStack())
            pass_stack.enter_context(temporary_steps(source.sparkSession))
            counted, stats = _count(source, extract, boxes, range(*bounds))
            passes.append((counted, range(*bounds), pass_stack))
            pass_stats.append(stats)

        def write_table(folder: str, columns: _ColumnBuilder) -> None:
            for counted, bucket_range, pass_stack in reversed(passes):
                with pass_stack:
                    _store(counted, folder, bucket_range, columns)

        totals = {name: sum(stats[name] for stats in pass_stats) for name in _FIGURES}
        totals["fullest"] = max(stats["fullest"] for stats in pass_stats)
        yield union_all(counted for counted, *_ in passes), totals, write_table


def _store_vocabulary(texts: DataFrame, folder: str, boxes: Boxes) -> dict[str, int]:
    """Store each token's id and count. Frequent tokens get small ids so that n-grams compress well."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.text_chunks(batches):
            hashes, indices, _ = _tokenize(chunk["text"], 0)
            yield _to_record_batch([hashes[1:]], count=np.bincount(indices)[1:])

    def build_columns(bucket_id: int, records: pa.RecordBatch) -> list[np.ndarray]:
        counts = as_numpy(records["count"])
        return [
            _FIRST_WORD_ID
            + np.argsort(np.argsort(-counts, kind="stable")) * boxes.count
            + bucket_id,
            counts,
        ]

    with _count_in_passes(texts, count_tokens, boxes, n_passes=1) as (
        _,
        totals,
        write_table,
    ):
        write_table(folder, build_columns)
    return totals


def discounts(counts_of_counts: list[int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2, and 3 or more. Use defaults if any is undefined or non-positive."""
    n = counts_of_counts
    if not all(n):
        return _FALLBACK_DISCOUNTS
    estimates = [
        k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1] for k in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _lower_order_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each counted n-gram, emit a continuation count for its suffix and successor statistics for its context."""
    for _, records in iter_payloads(batches):
        records = records.filter(pc.greater(records["count"], 0))
        keys = _keys(records)
        counts = as_numpy(records["count"])
        context_stats = {"total": counts} | dict(
            zip(_FOLLOWERS, (counts == 1, counts == 2, counts > 2), strict=True)
        )
        yield _to_record_batch(
            map(np.append, keys[1:], keys[:-1]),
            count=np.repeat([True, False], len(counts)),
            **{
                name: np.append(np.zeros_like(values), values)
                for name, values in context_stats.items()
            },
        )


def _store_ngrams(
    source: DataFrame,
    extract: Callable,
    folders: list[str],
    boxes: list[Boxes],
    higher_discounts: list[float] | None = None,
) -> tuple[int, float]:
    """Count and store the n-grams for the last folder, recursively deriving all lower orders.

    Each entry holds the n-gram's discounted count and its statistics as a context: the total successor count and the
    backoff mass under ``higher_discounts``, the discounts of the next higher order. Return the total count and backoff
    mass of the empty context.
    """
    n_passes = min(_MOST_PASSES, Boxes.holding(boxes[-1].count, _BOXES_PER_PASS).count)
    with _count_in_passes(source, extract, boxes[-1], n_passes) as (
        counted,
        totals,
        write_table,
    ):
        current_discounts = discounts([totals[name] for name in _COUNTS_OF_COUNTS])

        def build_columns(_: int, records: pa.RecordBatch) -> list[np.ndarray]:
            counts = as_numpy(records["count"])
            discounted = (
                counts - np.array([0, *current_discounts])[np.minimum(counts, 3)]
            )
            if higher_discounts is None:
                return [discounted, np.zeros(len(counts)), np.zeros(len(counts))]
            backoff_mass = sum(
                discount * as_numpy(records[name])
                for name, discount in zip(_FOLLOWERS, higher_discounts, strict=True)
            )
            return [discounted, as_numpy(records["total"]), backoff_mass]

        if len(folders) > 1:
            root_stats = _store_ngrams(
                counted,
                _lower_order_counts,
                folders[:-1],
                boxes[:-1],
                current_discounts,
            )
        else:
            successor_counts = [
                totals["n1"],
                totals["n2"],
                totals["types"] - totals["n1"] - totals["n2"],
            ]
            root_stats = totals["tokens"], float(
                np.dot(current_discounts, successor_counts)
            )
        write_table(folders[-1], build_columns)
    return root_stats


def train_language_model(
    documents: DataFrame,
    folder: str,
    order: int = 3,
    box_bytes: int = arrays.CHUNK_BYTES * 3 // 4,
    most_mapped_bytes: int = MOST_MAPPED_BYTES,
) -> None:
    """Count all n-grams of up to ``order`` tokens and save the model to a new folder accessible to all executors.

    Duplicate rows are counted, and a null or empty text contributes only its end token. No pruning is applied. Words
    and n-grams are looked up by 64-bit hash. A task aggregates the n-grams of about ``box_bytes`` of text at a time. If
    the vocabulary exceeds ``most_mapped_bytes``, no executor loads it in full.
    """
    filesystem = HadoopFileSystem(documents.sparkSession, folder)
    texts = select_texts(documents).select("text")
    if order < 1:
        raise ValueError("the order must be at least 1")
    if filesystem.exists(folder):
        raise FileExistsError(folder)
    folder = filesystem.absolute(folder)
    n_bytes = texts.agg(total(F.octet_length("text") + 1)).first()[0]
    word_buckets = Boxes.holding(n_bytes, box_bytes * _NGRAMS_PER_WORD)
    ngram_buckets = Boxes.holding(n_bytes, box_bytes)
    table_buckets = [word_buckets, word_buckets] + [ngram_buckets] * (order - 1)
    folders = [f"{folder}/{Path(folder).name}-{length}" for length in range(order + 1)]

    filesystem.make_folder(folders[0])
    vocab_stats = _store_vocabulary(texts, folders[0], word_buckets)
    id_type = np.min_scalar_type(
        _FIRST_WORD_ID + vocab_stats["fullest"] * word_buckets.count
    )
    source, read_chunks = attach_lookups(
        documents, [_vocabulary_table(folders[0], word_buckets)], most_mapped_bytes
    )

    def extract_highest_order_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, (vocabulary,) in read_chunks(batches):
            hashes, indices, _ = _tokenize(chunk["text"], order - 1)
            ids = _ids_and_counts(vocabulary, hashes)[0].astype(id_type)[indices]
            if (ids == _UNKNOWN_ID).any():
                raise RuntimeError(
                    "the documents have changed since their words were counted"
                )
            ends = np.flatnonzero(indices)
            yield _to_record_batch(
                (ids[ends - lag] for lag in reversed(range(order))),
                count=np.ones(len(ends), np.int8),
            )

    root_stats = _store_ngrams(
        source, extract_highest_order_ngrams, folders[1:], table_buckets[1:]
    )
    summary = _ModelMetadata(
        vocab_stats["tokens"],
        vocab_stats["types"],
        [buckets.count for buckets in table_buckets],
        *root_stats,
    )
    manifest = {
        "format": _FORMAT,
        "name": Path(folder).name,
        "summary": asdict(summary),
    }
    filesystem.create_text(f"{folder}/summary.json", json.dumps(manifest))


def _ngram_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram ending at each position of ``text``, an array of token ids."""
    return arrays.hash_rows([np.roll(text, lag) for lag in reversed(range(length))])


def _probabilities(
    summary: _ModelMetadata, ngrams: list[Lookup], ids: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Compute each token's interpolated probability.

    The base distribution is uniform over the vocabulary plus the unknown token.
    """
    token_ids = ids[indices]
    probability = np.full(len(indices), 1 / (summary.n_words + 1))
    context_total = summary.root_total
    backoff_mass = summary.root_freed
    for length, lookup in enumerate(ngrams, 1):
        if length == 1:
            entries = lookup(_ngram_hashes(ids, 1)).take(indices, axis=0)
        else:
            entries = lookup(_ngram_hashes(token_ids, length))
        np.divide(
            entries[:, 0] + backoff_mass * probability,
            context_total,
            out=probability,
            where=context_total > 0,
        )
        context_total = np.roll(entries[:, 1], 1)
        backoff_mass = np.roll(entries[:, 2], 1)
    return probability


def _score(
    summary: _ModelMetadata, chunk: pa.RecordBatch, vocabulary: Lookup, *ngrams: Lookup
) -> pa.RecordBatch:
    hashes, indices, bounds = _tokenize(chunk["text"], len(ngrams) - 1)
    ids, counts = _ids_and_counts(vocabulary, hashes)
    is_token = indices > 0
    scores = {
        "base_score": np.log10((counts + 1) / (summary.n_tokens + summary.n_words + 1))[
            indices
        ],
        "score": np.log10(_probabilities(summary, list(ngrams), ids, indices)),
    }
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": arrays.sums(is_token, bounds),
            "n_known": arrays.sums((counts > 0)[indices], bounds),
            "train_tokens": np.full(len(chunk), summary.n_tokens),
            **{
                name: np.add.reduceat(log_probs * is_token, bounds[:-1])
                for name, log_probs in scores.items()
            },
        }
    )


def _load_model(
    filesystem: HadoopFileSystem, folder: str
) -> tuple[_ModelMetadata, list[LookupTable]]:
    """Load a model's metadata and lookup tables: the vocabulary, followed by the n-grams from lowest order to highest."""
    manifest = json.loads(filesystem.read_text(f"{folder}/summary.json"))
    if manifest.get("format") != _FORMAT:
        raise ValueError(f"the model in {folder} has another format; train it again")
    summary = _ModelMetadata(**manifest["summary"])
    prefix = f"{filesystem.absolute(folder)}/{manifest['name']}"
    word_buckets, *ngram_buckets = map(Boxes, summary.boxes)

    def get_lookup_hashes(
        length: int, chunk: pa.RecordBatch, lookups: list[Lookup]
    ) -> np.ndarray:
        hashes, indices, _ = _tokenize(chunk["text"], len(ngram_buckets) - 1)
        ids, _ = _ids_and_counts(lookups[0], hashes)
        return _ngram_hashes(ids if length == 1 else ids[indices], length)

    ngrams = [
        LookupTable(f"{prefix}-{n}", buckets, 3, partial(get_lookup_hashes, n))
        for n, buckets in enumerate(ngram_buckets, 1)
    ]
    return summary, [_vocabulary_table(f"{prefix}-0", word_buckets), *ngrams]


def score_texts(
    documents: DataFrame, folder: str, most_mapped_bytes: int = MOST_MAPPED_BYTES
) -> DataFrame:
    """Score each row with a saved model.

    Return ``doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity``. ``score`` is the text's log10
    probability, and ``base_score`` is the same under an add-one smoothed unigram baseline. Out-of-vocabulary words map
    to a single unknown token. A null or empty text consists of only its end token. A model trained on no rows scores
    every text as 0. Scoring fails if a required file is missing.

    For tables beyond the ``most_mapped_bytes`` limit, each task memory-maps only its own hash ranges. Scores are then
    computed eagerly, in passes over subsets of the documents, and materialized to the shared folder.
    """
    summary, tables = _load_model(
        HadoopFileSystem(documents.sparkSession, folder), folder
    )
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = map_with_lookups(
        documents, tables, most_mapped_bytes, partial(_score, summary), schema
    )
    return scored.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )
