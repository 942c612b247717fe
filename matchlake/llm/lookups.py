"""Lookup joins between texts and stored hash array tables.

Tables that fit on one machine are memory-mapped in full by every worker, so no text is shuffled. Larger tables stay
partitioned by hash range. Each text shard sends its distinct hashes to the *servers* for those ranges, tasks that map
only their own range's files, and receives the subset of the table it needs. Both strategies return the same rows.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm import arrays
from matchlake.llm.arrays import as_numpy
from matchlake.llm.columns import select_texts, materialize_step
from matchlake.llm.hash_arrays import HashArrays, mounted_path
from matchlake.llm.parcels import (
    PAYLOAD_SCHEMA,
    Boxes,
    iter_payloads,
    deserialize_payloads,
    write_payloads,
    write_shards,
)
from matchlake.operators.rows import total, union_all
from matchlake.sources.files import HadoopFileSystem
from matchlake.sources.scratch import temporary_steps

MOST_MAPPED_BYTES = 4 << 30
SHARD_BYTES = arrays.CHUNK_BYTES

_MOST_SHARDS_PER_SERVER = 4096
_MOST_FILES_PER_SERVER = 32
# Each pass scans the documents and tables, so the pass count is capped and the pass size grows with the corpus instead.
_MOST_PORTIONS = 12
_SHARDS_PER_PORTION = 32

Lookup = Callable[[np.ndarray], np.ndarray]
Reader = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, list[Lookup]]]
]


@dataclass(frozen=True)
class LookupTable:
    """A stored hash array table. ``wanted`` returns the hashes a text chunk needs, given the preceding tables' lookups.

    The chunk's lookup must be passed exactly those hashes, in a single call.
    """

    folder: str
    boxes: Boxes
    width: int
    wanted: Callable[[pa.RecordBatch, list[Lookup]], np.ndarray]


def _mapped_whole(documents: DataFrame, table: LookupTable) -> Callable[[], Lookup]:
    """Return a loader that opens the table in a task. If the table is not mounted, Spark copies it to each executor."""
    if not (path := mounted_path(table.folder)):
        documents.sparkSession.sparkContext.addFile(table.folder, recursive=True)
    return lambda: HashArrays(
        path or SparkFiles.get(Path(table.folder).name), table.boxes, table.width
    ).get


def _lookup_from_responses(responses: pa.RecordBatch) -> Lookup:
    """Build a lookup from one shard's responses.

    Responses can omit the hashes because a shard requests them in ascending order and each range preserves that order.
    """
    rows = as_numpy(responses["row"].flatten()).reshape(len(responses), -1)
    sort_order = arrays.stable_argsort(as_numpy(responses["range"]))

    def look_up(hashes: np.ndarray) -> np.ndarray:
        unique_hashes, inverse = arrays.distinct_hashes(hashes)
        if len(unique_hashes) != len(rows):
            raise RuntimeError(
                f"{len(unique_hashes)} hashes are looked up, but {len(rows)} were answered"
            )
        return rows.take(sort_order.take(inverse), axis=0)

    return look_up


def _read_shards_with_lookups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[Lookup]]]:
    for batch in batches:
        columns = (
            iter_payloads([pa.record_batch({"box": batch["box"], "parcel": col})])
            for col in batch.columns[1:]
        )
        for (_, shard), *responses in zip(*columns, strict=True):
            yield shard, [_lookup_from_responses(records) for _, records in responses]


def _fetch_table_subsets(
    shards: DataFrame, read_chunks: Reader, shard_buckets: Boxes, table: LookupTable
) -> DataFrame:
    """Add a payload column containing the subset of the table that each shard needs.

    Each hash range gets enough servers that a server handles about one shard's worth of requests. The number of shards
    per server is also capped to limit skew, since every shard requests the most frequent hashes.
    """
    ranges = Boxes(
        min(
            table.boxes.count,
            max(shard_buckets.count, table.boxes.count // _MOST_FILES_PER_SERVER) + 1,
        )
    )
    servers_per_range = (
        shard_buckets.count // min(ranges.count, _MOST_SHARDS_PER_SERVER) + 1
    )
    servers = Boxes(ranges.count * servers_per_range)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id, shard_with_lookups in zip(
                batch["box"].to_pylist(), read_chunks(iter([batch])), strict=True
            ):
                hashes, _ = arrays.distinct_hashes(table.wanted(*shard_with_lookups))
                shard_ids = np.full(len(hashes), shard_id)
                server_ids = ranges.of(hashes) * servers_per_range + Boxes(
                    servers_per_range
                ).of(arrays.hash_rows([shard_ids[:1]]))
                yield servers.post(
                    pa.record_batch({"shard": shard_ids, "hash": hashes}), server_ids
                )

    def serve_requests(bucket: pa.Table) -> pa.Table:
        requests = deserialize_payloads(bucket)
        hashes = as_numpy(requests["hash"])
        rows = HashArrays(table.folder, table.boxes, table.width).get(hashes)
        rows = pa.FixedSizeListArray.from_arrays(rows.ravel(), table.width)
        return shard_buckets.reply(
            pa.record_batch(
                {"shard": requests["shard"], "range": ranges.of(hashes), "row": rows}
            )
        )

    responses = servers.deliver(
        shards.mapInArrow(build_requests, PAYLOAD_SCHEMA)
    ).applyInArrow(serve_requests, PAYLOAD_SCHEMA)
    subsets = shard_buckets.replies(responses).toDF(
        "box", f"excerpt{len(shards.columns)}"
    )
    return shards.join(write_payloads(subsets, n=F.count("*"))[0].hint("merge"), "box")


def _split_tables_by_size(
    documents: DataFrame, tables: Sequence[LookupTable], most_mapped_bytes: int
) -> tuple[list, Sequence[LookupTable]]:
    """Return loaders for the leading tables that together fit in ``most_mapped_bytes``, and the remaining tables."""
    filesystem = HadoopFileSystem(documents.sparkSession, tables[0].folder)
    n_mapped = sum(
        size <= most_mapped_bytes
        for size in accumulate(filesystem.size(table.folder) for table in tables)
    )
    return [_mapped_whole(documents, table) for table in tables[:n_mapped]], tables[
        n_mapped:
    ]


def _build_lookup_reader(
    documents: DataFrame, loaders: list, partitioned_tables: Sequence[LookupTable]
) -> tuple[DataFrame, Reader]:
    def read_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, list[Lookup]]]:
        lookups = [load_table() for load_table in loaders]
        if partitioned_tables:
            return (
                (shard, lookups + subset_lookups)
                for shard, subset_lookups in _read_shards_with_lookups(batches)
            )
        return ((chunk, lookups) for chunk in arrays.text_chunks(batches))

    if not partitioned_tables:
        return select_texts(documents), read_chunks
    shards, n_bytes = write_shards(documents, SHARD_BYTES)
    for table in partitioned_tables:
        shards = _fetch_table_subsets(
            shards, read_chunks, Boxes.holding(n_bytes, SHARD_BYTES), table
        )
    return shards, read_chunks


def attach_lookups(
    documents: DataFrame, tables: Sequence[LookupTable], most_mapped_bytes: int
) -> tuple[DataFrame, Reader]:
    """Return a DataFrame and a reader that turns its batches into ``doc_id, text`` chunks with one lookup per table."""
    return _build_lookup_reader(
        documents, *_split_tables_by_size(documents, tables, most_mapped_bytes)
    )


def map_with_lookups(
    documents: DataFrame,
    tables: Sequence[LookupTable],
    most_mapped_bytes: int,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``func(chunk, *lookups)`` to every chunk and return the resulting rows. See ``attach_lookups``.

    Requests and responses take several times the space of their texts. If any table is range-partitioned, documents are
    therefore processed in passes, keeping only each pass's result. ``documents`` must be deterministic across reads.
    """

    def map_chunks(df: DataFrame) -> DataFrame:
        source, read_chunks = _build_lookup_reader(df, loaders, partitioned_tables)
        return source.mapInArrow(
            lambda batches: (
                func(chunk, *lookups) for chunk, lookups in read_chunks(batches)
            ),
            schema,
        )

    loaders, partitioned_tables = _split_tables_by_size(
        documents, tables, most_mapped_bytes
    )
    if not partitioned_tables:
        return map_chunks(documents)
    n_bytes = select_texts(documents).agg(total(F.octet_length("text") + 1)).first()[0]
    n_passes = min(
        _MOST_PORTIONS, Boxes.holding(n_bytes, SHARD_BYTES * _SHARDS_PER_PORTION).count
    )
    assigned_pass = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_passes))
    results = []
    for pass_index in range(n_passes):
        with temporary_steps(documents.sparkSession, keep_last=True):
            results.append(
                materialize_step(
                    map_chunks(documents.filter(assigned_pass == pass_index))
                )
            )
    return union_all(results)
