"""Build a prefix trie of conversations and count the tokens that prefix sharing would save.

The input has one row per turn, with ``conv_id``, ``turn``, ``role`` and ``text``. Rows are ordered by ``turn``, nulls
first. Rows with the same ``turn``, including duplicates, are all kept and ordered by digest. A null role or text is
treated as empty, and rows with a null ``conv_id`` are ignored.

A node id is a 128-bit hash of its prefix, derived from the sum of each turn's depth-dependent hash. Running sums can
span tasks, so a conversation need not fit in a single task and no text is ever shuffled.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.centroids import TASK_NODES, subtree_sums
from matchlake.llm.columns import WHITE_SPACE, sanitize_text, materialize_step
from matchlake.operators.joins import skew_join
from matchlake.operators.rows import union_all
from matchlake.operators.sequences import CHUNK_ROWS, add_row_number, running_totals

_HASH_LANES = [f"lane{number}" for number in range(4)]
_ROLLUP_COLUMNS = ["n_leaves", "saved_tokens"]
_IDS_PER_PIECE_BITS = 14
_DIGEST_BATCH_SIZE = 10_000


class Trie(NamedTuple):
    """A trie's ``nodes`` and the ``paths`` of the conversations through it.

    Each ``nodes`` row has the ``node`` id, its ``parent`` (null for the root), its ``depth`` and the ``digest`` of its
    last turn. ``n_convs`` counts the conversations through the node, ``conv_id`` is their minimum id, and
    ``parent_conv_id`` is the parent's ``conv_id``. ``n_children`` counts its children and ``n_leaves`` the leaves in
    its subtree. ``saved_tokens`` counts the words saved in that subtree by processing each node once instead of once
    per conversation.

    ``paths`` has ``conv_id, turn, depth, node, is_end`` for each turn, plus one root row per conversation.
    """

    nodes: DataFrame
    paths: DataFrame


def _turn_digest() -> Column:
    role = sanitize_text("role")
    return F.unhex(
        F.sha2(F.concat_ws(":", F.length(role), role, sanitize_text()), 256)
    ).alias("digest")


def _turn_hashes(depth: Column, digest: Column) -> list[Column]:
    """Return a turn's contribution to each lane of the node hash, limited to 32 bits so the sums cannot overflow."""
    return [
        F.shiftright(F.xxhash64(F.lit(lane), depth.cast("long"), digest), 32)
        for lane in _HASH_LANES
    ]


def _node_id(depth: Column, lanes: list[Column]) -> Column:
    return F.unhex(F.md5(F.concat_ws(",", depth, *lanes)))


def _conv_id() -> Column:
    return F.col("conv_id").cast("long").alias("conv_id")


def _conversation_paths(
    turns: DataFrame, conversations: DataFrame | None, chunk_rows: int
) -> DataFrame:
    """Return each conversation's path nodes, with their depth-1 ancestor (``top``) and remaining turns (``left``)."""
    n_words = (
        F.regexp_count(sanitize_text(), F.lit(f"[^{WHITE_SPACE}]+"))
        .cast("long")
        .alias("words")
    )
    turns = materialize_step(
        turns.select(_conv_id(), "turn", _turn_digest(), n_words).filter(
            F.isnotnull("conv_id")
        )
    )
    all_rows = (
        turns
        if conversations is None
        else union_all([turns, conversations.select(_conv_id()).dropna()])
    )
    conv_stats = all_rows.groupBy("conv_id").agg(
        F.count("digest").alias("length"),
        F.min(F.when(F.isnotnull("digest"), F.struct("turn", "digest")))[
            "digest"
        ].alias("opening"),
    )
    first_depth = F.lit(1)
    root = _node_id(F.lit(0), [F.lit(0)] * len(_HASH_LANES))
    first_node = _node_id(first_depth, _turn_hashes(first_depth, F.col("opening")))
    conv_stats = materialize_step(
        conv_stats.select("conv_id", "length", first_node.alias("top"))
    )

    depth = F.col("depth")
    turn_hashes = dict(
        zip(_HASH_LANES, _turn_hashes(depth, F.col("digest")), strict=True)
    )
    numbered_turns = add_row_number(
        turns, ["conv_id"], ["turn", "digest"], "depth", chunk_rows
    )
    prefix_sums = running_totals(
        numbered_turns, ["conv_id"], ["depth"], turn_hashes, chunk_rows
    )
    edge_columns = {
        "node": _node_id(depth, list(map(F.col, _HASH_LANES))),
        "parent": _node_id(
            depth - 1,
            [F.col(lane) - turn_hash for lane, turn_hash in turn_hashes.items()],
        ),
    }
    edges = skew_join(
        prefix_sums.withColumns(edge_columns).drop(*_HASH_LANES), conv_stats, "conv_id"
    )
    roots = conv_stats.withColumns(
        {"depth": F.lit(0), "words": F.lit(0), "node": root, "top": root}
    )
    return materialize_step(
        union_all([edges, roots])
        .withColumn("left", F.col("length") - depth)
        .drop("length")
    )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    task_nodes: int = TASK_NODES,
    chunk_rows: int = CHUNK_ROWS,
) -> Trie:
    """Build the prefix trie of ``turns``.

    ``conversations`` may list additional ``conv_id`` values that have no turns and so end at the root. If there are no
    conversations at all, the trie is empty and has no root.
    """
    paths = _conversation_paths(turns, conversations, chunk_rows)
    # A node's load is the number of path rows in its subtree, across all conversations.
    forest = materialize_step(
        paths.groupBy("node", "parent", "top", "depth", "digest").agg(
            F.min("conv_id").alias("path"),
            F.count("*").alias("n_convs"),
            F.sum(F.col("left") + 1).alias("load"),
            (F.max("left") == 0).cast("long").alias("n_leaves"),
            (F.sum("words") - F.max("words")).alias("saved_tokens"),
        )
    )
    rollup = subtree_sums(
        forest, paths.withColumnRenamed("conv_id", "path"), _ROLLUP_COLUMNS, task_nodes
    )
    # The trie was split at the root into one tree per distinct first turn, so assign the root the grand totals here.
    totals = forest.agg(*(F.sum(name).alias(name) for name in _ROLLUP_COLUMNS)).first()
    root_updates = {
        name: F.when(F.col("depth") == 0, totals[name]).otherwise(F.col(name))
        for name in _ROLLUP_COLUMNS
    }

    child_counts = forest.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    parents = forest.select("node", "path").toDF("parent", "parent_conv_id")
    nodes = skew_join(rollup.withColumns(root_updates), parents, "parent", "left").join(
        child_counts, "node", "left"
    )
    return Trie(
        nodes.withColumnRenamed("path", "conv_id").fillna({"n_children": 0}),
        paths.select(
            "conv_id", "turn", "depth", "node", (F.col("left") == 0).alias("is_end")
        ),
    )


def with_turn_texts(trie: Trie, turns: DataFrame) -> DataFrame:
    """Return the non-root nodes with the ``role`` and ``text`` of their last turn, one row per distinct prefix."""
    turn_texts = turns.select(
        _turn_digest(),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    return skew_join(trie.nodes, turn_texts.distinct(), "digest")


def _digest_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[bytes, str]]:
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        for node, node_chunks in groupby(chunks, itemgetter(0)):
            digest = hashlib.sha256(next(node_chunks)[1])
            for _, ids in node_chunks:
                digest.update(b"," + ids)
            yield node, digest.hexdigest()

    for rows in batched(iter_digests(), _DIGEST_BATCH_SIZE):
        yield pa.record_batch(
            list(map(list, zip(*rows))), names=["node", "ends_sha256"]
        )


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the hash of the sorted, comma-separated ids of conversations ending there.

    The ids are concatenated in parallel, in chunks of bounded size. SHA-256 is sequential, so each node's chunks are
    then streamed through a single task, which holds one batch in memory at a time.
    """
    grouped = trie.paths.filter("is_end").groupBy(
        "node", F.shiftright("conv_id", _IDS_PER_PIECE_BITS).alias("piece")
    )
    ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    chunks = (
        grouped.agg(ids.cast("binary").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "piece")
    )
    digests = chunks.mapInArrow(_digest_pieces, "node binary, ends_sha256 string")
    return trie.nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )
