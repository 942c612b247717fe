"""Compact the many small data folders that incremental updates add to a store's tables."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.rows import total
from matchlake.plans.storage import dead_folders
from matchlake.sources.scratch import create_small_table
from matchlake.sources.store import TARGET_FILE_BYTES, Store
from matchlake.website import STORED_TABLES

log = logging.getLogger(__name__)


class ConsolidationStats(NamedTuple):
    """A table's file and row counts before and after compaction."""

    table_name: str
    files_before: int
    rows_before: int
    files_after: int
    rows_after: int


def consolidate_table(
    store: Store, table: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> ConsolidationStats:
    """Compact a table's small files, unless nothing has been added since the last compaction.

    The new files are committed only if the row count is unchanged. Replaced folders written by this ``store``
    instance are then deleted; older ones remain until the store's history is expired.
    """
    counts_before = store.n_files(table), store.read(table).count()
    with store.transaction():
        store.consolidate(table, target_file_bytes)
        stats = ConsolidationStats(
            table, *counts_before, store.n_files(table), store.read(table).count()
        )
        if stats.rows_after != stats.rows_before:
            raise RuntimeError(f"consolidating would change the rows: {stats}")
    store.free_replaced()
    log.info("%s had %d files with %d rows, and has %d files with %d rows", *stats)
    return stats


def consolidate_store(
    spark: SparkSession, store_folder: str, tables: Sequence[str] = STORED_TABLES
) -> DataFrame:
    """Compact a store's tables and report before/after file and row counts, plus the folders eligible for expiry."""
    store = Store(spark, store_folder)
    schema = "table_name string, files_before long, rows_before long, files_after long, rows_after long"
    report = create_small_table(
        spark, [consolidate_table(store, table) for table in tables], schema
    )
    grouped = report.join(
        dead_folders(spark, store_folder), "table_name", "left"
    ).groupBy(report.columns)
    return grouped.agg(
        total("n_bytes").alias("dead_bytes"),
        F.sort_array(F.collect_list("path")).alias("dead_folders"),
    )
