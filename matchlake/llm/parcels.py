"""Shuffle and group large numbers of small records in Spark.

With one row per word or n-gram, Spark's row overhead is several times the size of the data. Instead, each task assigns
its records to numbered *buckets* (column ``box``), each small enough to fit in one task's memory, and emits one
compressed Arrow table, a *payload* (column ``parcel``), per bucket. Spark then groups the payloads by bucket.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from matchlake.llm.arrays import (
    as_numpy,
    changes,
    hash_rows,
    stable_argsort,
    text_chunks,
)
from matchlake.llm.columns import select_texts, materialize_step
from matchlake.sources.scratch import observe_metrics

PAYLOAD_SCHEMA = "box long, parcel binary"
FAN_OUT = 1024
BUCKETS_PER_TASK = 32

# Parquet's defaults are tuned for small values. Payloads are large and already compressed.
_PAYLOAD_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}

Combiner = Callable[[pa.RecordBatch], tuple[pa.RecordBatch, np.ndarray]]


def pack(records: pa.Table | pa.RecordBatch) -> bytes:
    """Serialize records to a zstd-compressed Arrow IPC payload."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
        writer.write(records)
    return sink.getvalue().to_pybytes()


def concat_record_batches(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate record batches, promoting each integer column to its widest type across the batches."""
    if all(batch.schema == batches[0].schema for batch in batches):
        return pa.concat_batches(batches)
    return pa.concat_batches(
        pa.concat_tables(
            map(pa.table, batches), promote_options="permissive"
        ).to_batches()
    )


def deserialize_payloads(payloads: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
    """Deserialize one or more payloads into a single record batch.

    Record order within each payload is preserved, and the result does not depend on the order of the payloads.
    Producers may use the narrowest integer types that fit their values; each column is promoted to the widest one.
    """
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.ipc.open_stream(payload, options=options)
        for payload in sorted(payloads["parcel"].to_pylist())
    )
    return concat_record_batches([batch for stream in streams for batch in stream])


def iter_payloads(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the bucket ID and deserialized records of each payload."""
    for batch in batches:
        for row_index, bucket_id in enumerate(batch["box"].to_pylist()):
            yield bucket_id, deserialize_payloads(batch.slice(row_index, 1))


def write_payloads(
    payloads: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write payloads to shared storage and collect aggregate metrics during the write. Null metrics become 0."""
    payloads, observation = observe_metrics(payloads, **metrics)
    return materialize_step(payloads, _PAYLOAD_WRITE_OPTIONS), {
        name: value or 0 for name, value in observation.get.items()
    }


def write_shards(documents: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Write documents as ``doc_id, text`` payloads. Return the shards (ID in ``box``) and the total text bytes."""

    def serialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, shard_bytes):
            yield pa.record_batch(
                {"parcel": [pack(chunk)], "n_bytes": [chunk["text"].nbytes]}
            )

    shards = select_texts(documents).mapInArrow(
        serialize_shards, "parcel binary, n_bytes long"
    )
    shards, metrics = write_payloads(
        shards.withColumn("box", F.monotonically_increasing_id()),
        n_bytes=F.sum("n_bytes"),
    )
    return shards.select("box", "parcel"), metrics["n_bytes"]


def _route_records(
    records: pa.RecordBatch, bucket_ids: np.ndarray, salt: int, span: int
) -> pa.RecordBatch:
    """Pack records by next hop, which ``salt`` selects from the range of ``span`` buckets holding their destination."""
    next_hops = bucket_ids - bucket_ids % span + salt % span
    order = stable_argsort(next_hops)
    records = (
        records.append_column("final_box", pa.array(bucket_ids))
        if span > 1
        else records
    ).take(order)
    starts = np.flatnonzero(changes(next_hops[order]))
    payloads = [
        pack(records[start:end])
        for start, end in pairwise([*starts.tolist(), len(order)])
    ]
    return pa.record_batch(
        {"box": next_hops[order[starts]], "parcel": pa.array(payloads, pa.binary())}
    )


def _forward_payloads(
    grouped_payloads: GroupedData, span: int, combiner: Combiner | None
) -> DataFrame:
    def route_to_next_hop(bucket: pa.Table) -> pa.Table:
        records = deserialize_payloads(bucket)
        records, bucket_ids = records.drop_columns("final_box"), as_numpy(
            records["final_box"]
        )
        if combiner:
            records, bucket_ids = combiner(records)
        return pa.table(
            _route_records(records, bucket_ids, bucket["box"][0].as_py(), span)
        )

    return grouped_payloads.applyInArrow(route_to_next_hop, PAYLOAD_SCHEMA)


@dataclass(frozen=True)
class Boxes:
    """Partitions records into buckets with IDs in ``[0, count)``.

    A task writing directly to millions of buckets would emit one record per payload. Records are therefore routed
    through as many shuffle stages as needed for each producer to write to at most ``fan_out`` buckets at once.
    """

    count: int
    fan_out: int = field(default_factory=lambda: FAN_OUT)

    @staticmethod
    def holding(total_size: float, bucket_size: int) -> "Boxes":
        """Create enough buckets to split ``total_size`` into about ``bucket_size`` each."""
        return Boxes(int(total_size // bucket_size) + 1)

    @property
    def _spans(self) -> list[int]:
        spans = [1]
        while spans[0] * self.fan_out < self.count:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Map 64-bit hashes to bucket IDs by range partitioning, so sorted hashes are also sorted by bucket."""
        return ((hashes >> 32) * np.uint64(self.count) >> 32).view(np.int64)

    def post(self, records: pa.RecordBatch, bucket_ids: np.ndarray) -> pa.RecordBatch:
        """Pack records into payloads for the first shuffle stage. Runs inside a task."""
        return _route_records(
            records, bucket_ids, int(bucket_ids.sum()), self._spans[0]
        )

    def _grouped(self, payloads: DataFrame) -> GroupedData:
        """Group payloads by bucket, repartitioning if the session's shuffle partitions would get too many buckets."""
        n_partitions = self.count // BUCKETS_PER_TASK
        if n_partitions > int(
            payloads.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            payloads = payloads.repartition(n_partitions, "box")
        return payloads.groupBy("box")

    def deliver(
        self, payloads: DataFrame, combiner: Combiner | None = None
    ) -> GroupedData:
        """Shuffle the payloads produced by ``post`` and group them by destination bucket.

        The optional ``combiner`` pre-aggregates records at each intermediate stage and returns them with their bucket
        IDs. A key emitted by every task then reaches its bucket at most ``fan_out`` times.
        """
        for span in self._spans[1:]:
            payloads = _forward_payloads(self._grouped(payloads), span, combiner)
        return self._grouped(payloads)

    def reply(self, responses: pa.RecordBatch) -> pa.Table:
        """Use ``post`` to route records back to the shard in their ``shard`` column. Runs inside a task."""
        return pa.table(
            self.post(responses, self.of(hash_rows([as_numpy(responses["shard"])])))
        )

    def replies(self, payloads: DataFrame) -> DataFrame:
        """Regroup the output of ``reply`` into one payload per shard with responses, with the shard ID in ``box``."""

        def split_by_shard(bucket: pa.Table) -> pa.Table:
            responses = deserialize_payloads(bucket)
            shard_ids = as_numpy(responses["shard"])
            by_shard = {
                int(shard_id): pack(responses.filter(shard_ids == shard_id))
                for shard_id in np.unique(shard_ids)
            }
            return pa.table({"box": list(by_shard), "parcel": list(by_shard.values())})

        return self.deliver(payloads).applyInArrow(split_by_shard, PAYLOAD_SCHEMA)
