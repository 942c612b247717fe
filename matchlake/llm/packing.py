"""Packing tokenized documents into training sequences of one length.

All documents are laid end to end and the stream is cut at every multiple of the length, so only the last sequence
needs padding. A first pass gives each document its offset within its partition. Prefix sums over the partitions'
totals then place it in the stream. No ids are shuffled to get there.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm import arrays
from matchlake.llm.columns import select_texts, materialize_step
from matchlake.llm.tokens import (
    ID_TYPE,
    BatchTransform,
    token_count,
    make_word_tokenizer_transform,
)
from matchlake.operators.joins import skew_join

SEQUENCE_LENGTH = 2048

_MAX_BROADCAST_PARTS = 2_000_000
# The second pass runs under the caller's settings. Small row groups keep its reader's batches small all the same.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(2 << 20),
    "parquet.page.size": str(256 << 10),
}


def _ids_to_bytes(*ids: int) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def _offsets_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Place each row's ids, and one more for its end, after those of the rows before it."""
    part, so_far = TaskContext.get().partitionId(), 0
    for batch in batches:
        bounds = so_far + arrays.lengths_to_bounds(
            arrays.as_numpy(pc.binary_length(batch["ids"])) // ID_TYPE.itemsize + 1
        )
        so_far = bounds[-1]
        placed = {
            "part": np.full(len(batch), part),
            "in_part": bounds[:-1],
            "doc_tokens": np.diff(bounds),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": batch["ids"], **placed}
        )


def _with_stream_offsets(rows: DataFrame, first_pass: BatchTransform) -> DataFrame:
    """Add ``doc_tokens`` and ``begin``, the tokens before a row. The first pass is written, so no retry moves a row."""
    schema = "doc_id long, ids binary, part long, in_part long, doc_tokens long"
    placed = materialize_step(rows.mapInArrow(first_pass, schema), _SMALL_ROW_GROUPS)
    totals = placed.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    parts = materialize_step(totals.select("part", before.alias("before")))
    small = parts.count() <= _MAX_BROADCAST_PARTS
    joined = (
        placed.join(F.broadcast(parts), "part")
        if small
        else skew_join(placed, parts, "part")
    )
    return joined.select(
        "doc_id",
        "ids",
        "doc_tokens",
        (F.col("before") + F.col("in_part")).alias("begin"),
    )


def _cut(
    rows: DataFrame, first_pass: BatchTransform, end_id: int, length: int
) -> DataFrame:
    if length < 1:
        raise ValueError("sequences must hold at least one token")
    stream = _with_stream_offsets(rows, first_pass).withColumn(
        "ids", F.concat("ids", F.lit(_ids_to_bytes(end_id)))
    )
    touched = F.sequence(
        F.expr(f"begin div {length}"), F.expr(f"(begin + doc_tokens - 1) div {length}")
    )
    opening = F.col("sequence_id") * length - F.col("begin")
    start = F.greatest(opening, F.lit(0))
    size = F.least(opening + length, "doc_tokens") - start
    first_byte, n_bytes = (
        (tokens * ID_TYPE.itemsize).cast("int") for tokens in (start, size)
    )
    return stream.withColumn("sequence_id", F.explode(touched)).select(
        "doc_id",
        start.alias("start"),
        size.alias("length"),
        F.substring("ids", first_byte + 1, n_bytes).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (start - opening).alias("offset"),
    )


def split_into_segments(
    encoded: DataFrame, end_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """One row for each stretch of a document within a sequence, from the rows ``doc_id, ids``.

    Every row, also a repeated one, is packed with ``end_id`` after its ids; with null or no ids that is its only token.
    A piece has ``doc_id``, its ``start`` in the document, its ``length`` and ``ids``, the document's ``doc_tokens``,
    and the ``sequence_id`` and ``offset`` where it lies. Sequences are numbered from 0, and all but the last are full.
    """
    rows = encoded.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("ids", F.lit(b"")).alias("ids"),
    )
    return _cut(rows, _offsets_in_partition, end_id, length)


def pack_texts(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """``cut_pieces`` of what ``tokenize_words`` gives, with the tokenizing done in the first pass."""
    tokenize = make_word_tokenizer_transform(documents.sparkSession, tokenizer_path)
    return _cut(
        select_texts(documents),
        lambda batches: _offsets_in_partition(tokenize(batches)),
        end_id,
        length,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """``sequence_id, n_tokens, ids, boundaries`` from the pieces, with a ``doc_id, start, offset, length`` per piece.

    A short sequence is padded to ``length``, unless its own length is a power of two.
    """
    fields = ("doc_id", "start", "offset", "length")
    gathered = pieces.groupBy("sequence_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct("offset", "ids", F.struct(*fields).alias("boundary"))
            )
        ).alias("pieces")
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda so_far, piece: F.concat(so_far, piece["ids"])
    )
    joined = gathered.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.boundary").alias("boundaries")
    )
    padded = F.rpad("ids", length * ID_TYPE.itemsize, F.lit(_ids_to_bytes(pad_id)))
    return joined.select(
        "sequence_id",
        token_count().alias("n_tokens"),
        F.when(F.bit_count(token_count()) == 1, F.col("ids"))
        .otherwise(padded)
        .alias("ids"),
        "boundaries",
    )
