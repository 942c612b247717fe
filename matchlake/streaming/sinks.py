"""Exactly-once sinks that write streaming micro-batches to a store."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchlake.operators.rows import keep_last
from matchlake.sources.scratch import materialize, materialize_measured, temporary_steps
from matchlake.sources.store import Store


def start_query(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], object],
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, committing its changes atomically with the batch ID.

    Spark may replay the last micro-batch after a crash. The committed batch ID prevents it from being applied twice.
    """
    progress_key = f"{name}.last_delivery"

    def process_batch_once(micro_batch: DataFrame, batch_id: int) -> None:
        committed_id = store.note(progress_key)
        if committed_id is None or batch_id > committed_id:
            with temporary_steps(store.spark), store.transaction():
                process_batch(micro_batch)
                store.set_note(progress_key, batch_id)
        elif batch_id == committed_id:
            # A stateful query only commits its state when the micro-batch is consumed.
            micro_batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the checkpoint of {name} is at delivery {batch_id}, but the store is at {committed_id}"
            )

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch_once).start()


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per key, where each upsert writes only the changed rows.

    Updates are appended, and reads keep the latest row per key, ordered by the ``order`` columns and then by
    store version. The table is compacted once it has ``most_folders`` directories.
    """

    name: str
    keys: Sequence[str]
    order: Sequence[str] = ()
    most_folders: int = 16

    def merge(self, store: Store, updates: DataFrame) -> None:
        with store.transaction():
            store.append(
                self.name,
                updates.withColumn("store_version", F.lit(store.version).cast("long")),
            )
            if len(store.folders(self.name)) >= self.most_folders:
                store.replace(self.name, self._current(store))

    def read(self, store: Store) -> DataFrame:
        return self._current(store).drop(*self.order, "store_version")

    def _current(self, store: Store) -> DataFrame:
        return keep_last(
            store.read(self.name), self.keys, [*self.order, "store_version"]
        )


class RunningTotalsTable(UpsertTable):
    """A table of running totals per key, incremented by each micro-batch."""

    def _current(self, store: Store) -> DataFrame:
        df = store.read(self.name)
        sums = [
            F.sum(name).alias(name)
            for name in df.drop(*self.keys, "store_version").columns
        ]
        return df.groupBy(*self.keys).agg(
            *sums, F.max("store_version").alias("store_version")
        )


@dataclass(frozen=True)
class HistoryTable:
    """The full, deduplicated history of a stream, partitioned by the integer column ``period``.

    Data can arrive arbitrarily late, so no row can be evicted and Spark's state store would grow without bound. With
    this table, a micro-batch reads only the affected partitions and writes only its new rows.
    """

    name: str

    def add(self, store: Store, micro_batch: DataFrame) -> tuple[DataFrame, list[int]]:
        """Append distinct rows that are not yet in the history. Return those rows and the micro-batch's periods."""
        new_rows, metrics = materialize_measured(
            micro_batch.distinct(), periods=F.collect_set("period")
        )
        if store.has(self.name):
            new_rows = materialize(
                new_rows.subtract(self.read(store, metrics["periods"]))
            )
        store.append_slices(self.name, new_rows, "period")
        return new_rows, metrics["periods"]

    def read(self, store: Store, periods: Collection[int]) -> DataFrame:
        return store.read(self.name, periods)


def start_aggregate_sink(
    aggregate: DataFrame, store: Store, table: UpsertTable, every: str | None
) -> StreamingQuery:
    """Upsert the output of a streaming aggregation into ``table``."""
    return start_query(
        aggregate,
        store,
        table.name,
        lambda updates: table.merge(store, updates),
        every,
        mode="update",
    )
