"""Materialize intermediate results in a shared scratch directory so they survive executor loss."""

import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlake.sources.files import HadoopFileSystem

LOCAL_FOLDER_VARIABLE = "MATCHLAKE_LOCAL_SCRATCH"

_cleanup_paths: ContextVar[list[str]] = ContextVar("steps_to_remove")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session may name it in the environment instead."""
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_root and sc.master.partition("[")[0] == "local":
        scratch_root = os.environ.get(LOCAL_FOLDER_VARIABLE)
    if not scratch_root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach, "
            f"or {LOCAL_FOLDER_VARIABLE} for a local session"
        )
    return scratch_root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    sliced_by: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a DataFrame to a scratch path as Parquet, optionally partitioned by ``sliced_by``, and read it back.

    Like ``checkpoint``, this truncates the lineage. It also allows downstream column pruning and gives
    Spark accurate size statistics for deciding whether a join side is small enough to broadcast.
    ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.options(**(options or {})).parquet(path, partitionBy=sliced_by)
    _cleanup_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession, keep_last: bool = False) -> Iterator[None]:
    """On exit, delete the directories that ``materialize`` created within this context.

    Directories created outside such a context are retained, because the caller's DataFrames may still read them.
    With ``keep_last``, the last directory is treated as the result and handed over to the enclosing scope.
    """
    created_paths: list[str] = []
    outer_paths = _cleanup_paths.get([])
    token = _cleanup_paths.set(created_paths)
    try:
        yield
        if keep_last and created_paths:
            outer_paths.append(created_paths.pop())
    finally:
        _cleanup_paths.reset(token)
        for path in created_paths:
            HadoopFileSystem(spark, path).remove(path)


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an Observation that collects ``metrics`` on the next action, with no extra pass."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def materialize_measured(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect aggregate metrics in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)
