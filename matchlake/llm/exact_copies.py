"""Exact document deduplication, ignoring whitespace, using built-in Spark functions.

A few texts, such as error pages, can dominate a crawl. Misra-Gries sketches find candidate heavy hitters, an exact
count confirms them, and their survivors are broadcast so that their duplicates are resolved map-side. Only the
remaining digests are shuffled. Texts are considered equal if their SHA-256 digests match.
"""

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.columns import (
    WHITE_SPACE,
    drop_duplicate_documents,
    identity,
    sanitize_text,
    materialize_step,
)
from matchlake.operators.joins import skew_join

COUNTERS = 4096
# A sketch only reports counts above its error bound. This factor keeps that below half the heavy-hitter threshold.
_TRACKED_PER_COUNTER = 6
_ROWS_PER_SUMMARY = 1_000_000
_SUMMARIES_PER_MERGE = 32


def _digest() -> Column:
    stripped_text = reduce(
        lambda text, char: F.replace(text, F.lit(char)), WHITE_SPACE, sanitize_text()
    )
    return F.unhex(F.sha2(stripped_text, 256)).alias("digest")


def _dedup_candidates(documents: DataFrame) -> DataFrame:
    """Return each row's ``digest`` and ranking key, ``claim``, which sorts by most code points, then smallest id.

    The minimum ``claim`` per digest survives. A generated row id breaks ties between identical rows, and materializing
    it keeps it stable across retries.
    """
    neg_len = (-F.length(sanitize_text())).alias("shortness")
    row_id = F.monotonically_increasing_id().alias("serial")
    return materialize_step(
        documents.select(
            _digest(), F.struct(neg_len, identity(), row_id).alias("claim")
        )
    )


def frequent_candidates(df: DataFrame, n_rows: int, counters: int) -> DataFrame:
    """Return at most ``counters`` digests, including all that occur in more than ``1 / (counters + 1)`` of the rows.

    Each task builds a Misra-Gries sketch of its rows, and only the sketches are shuffled for tree aggregation. Spark's
    ``approx_top_k`` is such a sketch: when full, it subtracts the median count from every counter and keeps those that
    remain positive (Anderson et al., "A high-performance algorithm for identifying frequent items in data streams",
    2017). It requires the ``digest`` column to be numeric or a string.
    """
    max_items_tracked = F.lit(_TRACKED_PER_COUNTER * (counters + 1))
    sketches = df.select(F.spark_partition_id().alias("block"), "digest")
    n_blocks = n_rows // _ROWS_PER_SUMMARY
    sketch_agg = F.call_function(
        "approx_top_k_accumulate", F.col("digest"), max_items_tracked
    )
    while True:
        n_blocks = max(ceil(n_blocks / _SUMMARIES_PER_MERGE), 1)
        sketches = sketches.groupBy((F.col("block") % n_blocks).alias("block")).agg(
            sketch_agg.alias("summary")
        )
        if n_blocks == 1:
            top_k = F.call_function(
                "approx_top_k_estimate", F.col("summary"), F.lit(counters)
            )
            return sketches.select(F.explode(top_k["item"]).alias("digest"))
        sketch_agg = F.call_function(
            "approx_top_k_combine", F.col("summary"), max_items_tracked
        )


def _select_survivors(df: DataFrame) -> DataFrame:
    return df.groupBy("digest").agg(
        F.min("claim").alias("winner"), F.count("*").alias("group_size")
    )


def _heavy_hitter_survivors(df: DataFrame, counters: int) -> DataFrame:
    """Return ``digest, winner, group_size`` for confirmed heavy hitters, broadcast as at most ``counters`` rows."""
    n_rows = df.count()
    digest_hash = F.xxhash64("digest")
    candidates = frequent_candidates(
        df.select(digest_hash.alias("digest")), n_rows, counters
    ).toDF("candidate")
    survivors = _select_survivors(
        df.join(F.broadcast(candidates), digest_hash == F.col("candidate"), "semi")
    )
    return F.broadcast(
        materialize_step(
            survivors.filter(F.col("group_size") > max(1, n_rows // (counters + 1)))
        )
    )


def _flag_duplicates(documents: DataFrame, counters: int) -> DataFrame:
    """Return each row's ``digest, claim`` with its group's ``winner, group_size`` and a ``kept`` flag."""
    df = _dedup_candidates(documents)
    heavy_hitters = _heavy_hitter_survivors(df, counters)
    long_tail = df.join(heavy_hitters, "digest", "anti")
    joined = df.join(heavy_hitters, "digest").unionByName(
        skew_join(long_tail, _select_survivors(long_tail), "digest")
    )
    return joined.withColumn("kept", F.col("claim.serial") == F.col("winner.serial"))


def find_exact_copies(documents: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Flag exact duplicates, returning ``doc_id, keep_id, group_size, kept, digest`` for each row.

    ``digest`` hashes the text with whitespace removed. Exactly one row per digest is kept: the one with the most code
    points, then the smallest id, with remaining ties broken arbitrarily. Null, empty and blank texts are all equal.
    """
    keep_id = F.col("winner.identity.doc_id").alias("keep_id")
    return _flag_duplicates(documents, counters).select(
        "claim.identity.doc_id", keep_id, "group_size", "kept", "digest"
    )


def drop_exact_copies(documents: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Deduplicate documents using the same rules as ``find_exact_copies``, preserving all columns."""
    tied = (F.col("claim.identity") == F.col("winner.identity")).alias("tied")
    return drop_duplicate_documents(
        documents,
        _flag_duplicates(documents, counters)
        .filter(~F.col("kept"))
        .select("claim.identity", tied),
    )
