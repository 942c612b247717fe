"""Summary statistics for the three stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.dates import utc_month
from matchlake.operators.rows import union_all
from matchlake.sources.store import Store
from matchlake.website import DETAILS, LISTING_KINDS


def _read_stored_keys(store: Store) -> DataFrame:
    """Return ``table_name, id, time`` for every stored row."""
    columns_by_table = {
        **{kind.table: (kind.key, "timestamp") for kind in LISTING_KINDS},
        DETAILS: ("mid", "time"),
    }
    return union_all(
        store.read(table)
        .select(F.lit(table), *columns)
        .toDF("table_name", "id", "time")
        for table, columns in columns_by_table.items()
    )


def monthly_inventory(store: Store) -> DataFrame:
    """Return the row count, distinct key count and latest timestamp per table and month."""
    return (
        _read_stored_keys(store)
        .groupBy("table_name", utc_month(F.col("time")).alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("id").alias("n_ids"),
            F.max("time").alias("newest"),
        )
    )


def key_inventory(store: Store) -> DataFrame:
    """Return the row count and latest timestamp per table and key."""
    per_key = _read_stored_keys(store).groupBy("table_name", "id")
    return per_key.agg(F.count("*").alias("n_rows"), F.max("time").alias("newest"))
