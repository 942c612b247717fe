"""Readers for the crawl tables, always using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.schemas import SCHEMAS
from matchlake.sources.scratch import create_small_table
from matchlake.sources.store import Store


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table from a store, or from a directory containing ``<name>.parquet``."""
    return Store(spark, path).read(name)


def blocked_ids(store: Store) -> DataFrame:
    """Read the manually maintained ``blocked_ids.parquet``, or return an empty blocklist if the store has none."""
    if store.has("blocked_ids"):
        return store.read("blocked_ids")
    return create_small_table(store.spark, [], SCHEMAS["blocked_ids"].toDDL())


def write_table(df: DataFrame, path: str, name: str) -> DataFrame:
    """Replace a table with ``df`` and read it back. A failed write leaves the previous version readable."""
    store = Store(df.sparkSession, path)
    store.replace(name, df)
    return store.read(name)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition so expensive per-row work uses every core. No-op if there are already enough partitions.

    Hash-partitions by ``keys``. Without keys it uses round-robin partitioning, which makes each task sort its rows first.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_pages(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``listing_pages`` or ``match_pages`` from a Parquet file or directory, repartitioned for parsing."""
    return spread(spark.read.schema(SCHEMAS[name]).parquet(path))


def stream_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table as a stream of the Parquet files arriving in a directory."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(path)
