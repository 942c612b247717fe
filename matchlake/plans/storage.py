"""Read-only reports on which of a store's data files are still needed and how much space the rest use.

A file is ``live`` if the latest commit references its directory, ``replaced`` if only an earlier commit does, and
``unfinished`` if none does, meaning its write was aborted or is still in progress. Jobs track progress in commits
and streams keep their checkpoints outside the tables, so a restart needs only live files.

File listings and commits are both read as DataFrames and joined, so this scales to any number of either.
"""

import re
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.joins import skew_join
from matchlake.operators.rows import total, union_all
from matchlake.schemas import SCHEMAS
from matchlake.sources.files import HadoopFileSystem
from matchlake.sources.scratch import create_small_table
from matchlake.sources.store import COMMITS_DIR, Store
from matchlake.website import STORED_TABLES

LIVE, REPLACED, UNFINISHED = STATES = ("live", "replaced", "unfinished")

# Matches a write's directory name. Valid both as a glob and as a regular expression.
_WRITE_ID_GLOB = "[0-9a-f]" * 32
# Hadoop stages the output of finished and running tasks here until a write ends. Spark's file listing skips both.
_PENDING_GLOBS = ("_temporary/*", "_temporary/*/_temporary/*")
# Matches the path prefix that a commit would reference. Other store contents, such as models, do not match.
_PART_PATTERN = rf"""(?x) ^[^/]+ (?: \.parquet (?=/|$)
                          | /{_WRITE_ID_GLOB} (?: /_temporary (?=/) | (?:/[^/]+=[^/]*)? (?=/[^/]+$) ) )"""
_FILES_SCHEMA = "table_name string, part string, path string, n_rows long, n_bytes long, modified timestamp"


def _list_data_files(spark: SparkSession, root: str) -> DataFrame:
    """List the files of all writes and table dumps, each with the ``part`` prefix that a commit would reference."""
    fs = HadoopFileSystem(spark, root)
    patterns = [
        f"*/{_WRITE_ID_GLOB}",
        *(f"*/{_WRITE_ID_GLOB}/{subdir}" for subdir in _PENDING_GLOBS),
        *(f"{name}.parquet" for name in SCHEMAS),
    ]
    input_globs = [
        f"{root}/{pattern}" for pattern in patterns if fs.any_match(f"{root}/{pattern}")
    ]
    if not input_globs:
        return create_small_table(spark, [], _FILES_SCHEMA)

    options = dict.fromkeys(
        ("recursiveFileLookup", "ignoreCorruptFiles", "ignoreMissingFiles"), True
    )
    files = spark.read.load(input_globs, "binaryFile", **options).select(
        "*", "_metadata.file_path"
    )
    # No data columns are read, so row counts come from the Parquet footers.
    row_counts = (
        spark.read.load(input_globs, "parquet", "unread int", **options)
        .groupBy("_metadata.file_path")
        .count()
    )

    root_depth = len(re.findall("[^/]+", fs.absolute(root)))
    relative_path = F.regexp_replace("path", f"^(?:[^/]+/+){{{root_depth}}}", "")
    parts = files.withColumn(
        "part", F.regexp_extract(relative_path, _PART_PATTERN, 0)
    ).filter(F.col("part") != "")
    return parts.join(row_counts, "file_path", "left").select(
        F.regexp_replace("part", r"/.*|\.parquet$", "").alias("table_name"),
        "part",
        F.concat(F.lit(f"{root}/"), relative_path).alias("path"),
        F.coalesce("count", F.lit(0)).alias("n_rows"),
        F.col("length").alias("n_bytes"),
        F.col("modificationTime").alias("modified"),
    )


def _get_committed_parts(store: Store) -> DataFrame:
    """Return every ``part`` from any version of the store, with ``is_live`` flagging the current ones."""
    dumps = [
        (f"{name}.parquet", f"{store.root}/{name}.parquet" in store.folders(name))
        for name in SCHEMAS
    ]
    parts = create_small_table(store.spark, dumps, "part string, is_live boolean")
    if store.version:
        schema = "version long, tables map<string, struct<parts: array<string>>>"
        commits = store.spark.read.json(
            f"{store.root}/{COMMITS_DIR}/*.json", schema, mode="FAILFAST"
        )
        committed_part = F.explode(F.flatten(F.map_values("tables")["parts"]))
        parts = parts.union(
            commits.select(committed_part, F.col("version") >= store.version)
        )
    return parts.groupBy("part").agg(F.max("is_live").alias("is_live"))


def stored_files(spark: SparkSession, store_folder: str) -> DataFrame:
    """Return ``table_name, state, folder, path, n_rows, n_bytes, modified`` for each data file under the store root.

    Truncated files report zero rows. Zero-byte files and files referenced in other stores are excluded. References
    from other stores to this store's files cannot be detected.
    """
    # List files before reading commits, so that a write that commits in between is not reported as unfinished.
    files = _list_data_files(spark, store_folder.rstrip("/"))
    store = Store(spark, store_folder)
    state = (
        F.when(F.col("is_live"), LIVE)
        .when(~F.col("is_live"), REPLACED)
        .otherwise(UNFINISHED)
    )
    return skew_join(files, _get_committed_parts(store), "part", "left").select(
        "table_name",
        state.alias("state"),
        F.concat(F.lit(f"{store.root}/"), "part").alias("folder"),
        *files.drop("table_name", "part").columns,
    )


def dead_folders(spark: SparkSession, store_folder: str) -> DataFrame:
    """Return replaced and unfinished directories with their sizes. Each can be deleted once no job is running."""
    stale_files = stored_files(spark, store_folder).filter(F.col("state") != LIVE)
    return stale_files.groupBy(
        "table_name", "state", F.col("folder").alias("path")
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_files"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max("modified").alias("modified"),
    )


def storage_summary(
    spark: SparkSession, store_folder: str, tables: Sequence[str] = STORED_TABLES
) -> DataFrame:
    """Return row, file and byte counts per table and file state (live, replaced or unfinished)."""
    files = stored_files(spark, store_folder).filter(
        F.col("table_name").isin(list(tables))
    )
    all_states = create_small_table(
        spark, list(product(tables, STATES)), "table_name string, state string"
    )
    return (
        union_all([files, all_states])
        .groupBy("table_name", "state")
        .agg(
            total("n_rows").alias("n_rows"),
            F.count("path").alias("n_files"),
            total("n_bytes").alias("n_bytes"),
        )
    )
