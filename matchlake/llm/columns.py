"""Column expressions and DataFrame helpers shared by the text operators."""

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.operators.joins import skew_join
from matchlake.sources.scratch import materialize, observe_metrics

WHITE_SPACE = " \t\n\v\f\r"

STEP_SETTINGS = {
    # Upstream shuffle files are no longer needed once a step is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark's default batch sizes assume short rows. With documents, several batches would each hold tens of megabytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other columns are pruned and cannot collide with an operator's own."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def identity() -> Column:
    """Build a struct key that identifies and orders rows by ``doc_id`` (nulls last), then by text hash."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    text_hash = F.xxhash64(sanitize_text()).alias("text_hash")
    return F.struct(F.isnull("doc_id").alias("no_id"), doc_id, text_hash).alias(
        "identity"
    )


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct, so they pass through a filter without colliding with its columns."""
    return F.struct("*").alias("row")


def materialize_step(
    df: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize ``df`` to shared scratch storage with ``STEP_SETTINGS`` applied, then restore the session config."""
    conf = df.sparkSession.conf
    with ExitStack() as stack:
        for key, value in STEP_SETTINGS.items():
            stack.callback(conf.set, key, conf.get(key))
            conf.set(key, value)
        return materialize(df, options=options)


def drop_duplicate_documents(documents: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Drop documents whose ``identity`` appears in ``duplicates``, keeping one row for each identity marked ``tied``.

    The duplicates are materialized first so that Spark can broadcast them if small enough, avoiding a shuffle of the
    text. Otherwise the text is shuffled once. Ties are broken by the non-text columns, and each task emits at most one
    row per identity.
    """
    keys = ["no_id", "doc_id", "text_hash"]
    duplicates = (
        duplicates.select("identity.*", "tied")
        .fillna({"doc_id": 0})
        .groupBy(keys)
        .agg(F.max("tied").alias("tied"))
    )
    duplicates, metrics = observe_metrics(duplicates, ties=F.count_if("tied"))
    duplicates = materialize_step(duplicates)
    keyed = (
        documents.select(row_struct(), identity())
        .select("row", "identity.*")
        .fillna({"doc_id": 0})
    )
    survivors = skew_join(keyed, duplicates, keys, "anti")
    if metrics.get["ties"]:
        row_number = F.row_number().over(
            Window.partitionBy(keys).orderBy(F.to_json(F.col("row").dropFields("text")))
        )
        tied = skew_join(
            keyed, materialize_step(duplicates.filter("tied")), keys, "semi"
        ).withColumn("place", row_number)
        survivors = survivors.unionByName(
            tied.filter(F.col("place") == 1).drop("place")
        )
    return survivors.select("row.*")
