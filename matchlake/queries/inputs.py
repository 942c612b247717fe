"""Default parameters and I/O helpers for the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchlake.sources.scratch import new_scratch_path
from matchlake.sources.store import Store
from matchlake.sources.tables import spread

BASE_URL = "https://arena.example"
TEAM = "5752"
RIVAL = "6137"
TEAMS = (TEAM, RIVAL)
PLAYER = "103"
SEASON_START = date(2017, 1, 1)
FORECAST_CUTOFF = date(2017, 10, 1)
CRAWL_DAY = date(2018, 4, 2)


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a single snapshot of ``data_dir``, with page tables partitioned for parsing."""
    store = Store(spark, data_dir)
    return [spread(df) if "html" in df.columns else df for df in map(store.read, names)]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single table from ``data_dir``."""
    return tables(spark, data_dir, name)[0]


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a query's output directory, defaulting to a new scratch path."""
    return out_dir or new_scratch_path(spark, "output")


def output_store(spark: SparkSession, out_dir: str | None) -> Store:
    """Open a query's output store."""
    return Store(spark, output_folder(spark, out_dir))


def create_working_copy(
    spark: SparkSession, data_dir: str, out_dir: str | None, *names: str
) -> Store:
    """Open a query's output store, seeded with the named tables from ``data_dir``."""
    return output_store(spark, out_dir).start_from(Store(spark, data_dir), *names)
