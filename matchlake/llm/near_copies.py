"""Near-duplicate detection by Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated and then self-joined on Golay blocking keys, which produce no false negatives. Each
candidate pair is verified by its Hamming distance. A task emits only enough edges to connect its matches, rather than
all pairs. Duplicate groups are the connected components of the resulting graph.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm import arrays, golay
from matchlake.llm.arrays import as_numpy
from matchlake.llm.columns import (
    drop_duplicate_documents,
    identity,
    sanitize_text,
    materialize_step,
)
from matchlake.operators.graphs import connected_components, merge_sets
from matchlake.operators.joins import repartition_without_coalescing, skew_join

SHINGLE_WORDS = 4
BUILD_ROWS_PER_TILE = 4096

_SEED = 42
_PROBES_PER_BUILD_ROW = 16
_FINGERPRINTS_PER_CELL = 256
_PAIR_BATCH_SIZE = 1 << 20
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes."""
    words, bounds = arrays.split_words(pc.ascii_lower(texts))
    counts = np.maximum(
        arrays.window_counts(bounds, shingle_words), np.diff(bounds) > 0
    )
    text_indices = arrays.parent_indices(arrays.lengths_to_bounds(counts))
    starts = arrays.concat_ranges(bounds[:-1], counts)
    data, offsets = arrays.space_terminated_bytes(words)
    shingles = arrays.slice_bytes(
        data,
        offsets[starts],
        offsets[np.minimum(starts + shingle_words, bounds[text_indices + 1])] - 1,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingles)
    )
    bit_counts = [
        np.bincount(text_indices << 8 | byte, minlength=len(texts) << 8).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.text_chunks(batches, arrays.CHUNK_BYTES // 8):
            fingerprints = simhashes(chunk["text"], shingle_words)
            yield pa.record_batch(
                {"identity": chunk["identity"], "fingerprint": fingerprints}
            )

    texts = documents.select(identity(), sanitize_text().alias("text"))
    return materialize_step(
        texts.mapInArrow(
            fingerprint_batches,
            texts.select("identity").schema.add("fingerprint", "long"),
        )
    )


def _explode_blocking_keys(fingerprints: DataFrame) -> DataFrame:
    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(golay.fuzzy_keys(as_numpy(batch["fingerprint"])))

    return fingerprints.select("fingerprint").mapInArrow(
        generate_keys, "key long, fingerprint long, home boolean"
    )


def _assign_tiles(fingerprints: DataFrame, build_rows_per_tile: int) -> DataFrame:
    """Assign tiles so that every build/probe pair with the same blocking key shares a tile.

    Return ``tile, fingerprint, home``, where ``home`` marks the build side. Most keys fit in one tile. A hot key is
    salted into a grid of tiles, with the build side hashed across grid rows and the probe side across columns. The grid
    size is estimated from a sample and does not affect which pairs are compared.
    """
    sample_interval = max(1, build_rows_per_tile // 64)
    sample = _explode_blocking_keys(
        fingerprints.filter(F.pmod(F.hash("fingerprint"), F.lit(sample_interval)) == 0)
    )
    grids = sample.groupBy("key").agg(
        F.greatest(
            F.ceil(F.count_if("home") * sample_interval / build_rows_per_tile), F.lit(1)
        ).alias("height"),
        F.ceil(
            F.count("*")
            * sample_interval
            / (build_rows_per_tile * _PROBES_PER_BUILD_ROW)
        ).alias("width"),
    )
    grids = materialize_step(
        grids.filter(F.col("height") * F.col("width") > 1).hint("rebalance")
    )
    keyed = skew_join(
        _explode_blocking_keys(fingerprints), grids, "key", "left"
    ).fillna(1, ["height", "width"])
    join_sides = keyed.withColumn(
        "home",
        F.explode(
            F.when(F.col("home"), F.lit([True, False])).otherwise(F.lit([False]))
        ),
    )
    is_build = F.col("home")
    replica_id = F.col("line")
    salt = F.xxhash64("fingerprint")
    replica_ids = F.sequence(
        F.lit(0), F.when(is_build, F.col("width")).otherwise(F.col("height")) - 1
    )
    grid_row = F.when(is_build, F.pmod(salt, "height")).otherwise(replica_id)
    grid_column = F.when(is_build, replica_id).otherwise(F.pmod(salt, "width"))
    replicated = join_sides.withColumn("line", F.explode(replica_ids))
    return replicated.select(
        F.xxhash64("key", grid_row, grid_column).alias("tile"), "fingerprint", is_build
    )


def _spanning_links(cell: pa.Table, most_bits: int) -> pa.Table:
    """Join build and probe rows by tile, and link each fingerprint to the smallest in its local connected component."""
    sort_order = np.argsort(as_numpy(cell["tile"]))
    tiles, fingerprints, is_build = (
        as_numpy(cell[name])[sort_order] for name in ("tile", "fingerprint", "home")
    )
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    build_nodes = nodes[is_build]
    probe_nodes = nodes[~is_build]
    starts = np.searchsorted(tiles[~is_build], tiles[is_build])
    counts = np.searchsorted(tiles[~is_build], tiles[is_build], side="right") - starts
    roots = np.arange(len(distinct))
    for block in arrays.blocks(counts, _PAIR_BATCH_SIZE):
        a = np.repeat(build_nodes[block], counts[block])
        b = probe_nodes[arrays.concat_ranges(starts[block], counts[block])]
        is_match = (
            np.bitwise_count((distinct[a] ^ distinct[b]).view(np.uint64)) <= most_bits
        )
        roots = merge_sets(roots, a[is_match], b[is_match])
    is_non_root = distinct != distinct[roots]
    return pa.table({"a": distinct[is_non_root], "b": distinct[roots[is_non_root]]})


def link_fingerprints(
    fingerprints: DataFrame,
    most_bits: int,
    build_rows_per_tile: int = BUILD_ROWS_PER_TILE,
) -> DataFrame:
    """Return edges ``a, b`` between distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within Hamming distance ``most_bits``.
    """
    if not 0 <= most_bits <= golay.MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"the keys find fingerprints up to {golay.MAX_HAMMING_DISTANCE} bits apart"
        )

    def verify_candidates(cell: pa.Table) -> pa.Table:
        return _spanning_links(cell, most_bits)

    n_cells = fingerprints.count() // _FINGERPRINTS_PER_CELL + 1
    tiled = _assign_tiles(fingerprints, build_rows_per_tile).withColumn(
        "cell", F.pmod("tile", F.lit(n_cells))
    )
    return tiled.groupBy("cell").applyInArrow(verify_candidates, "a long, b long")


def _component_representatives(fingerprinted: DataFrame, most_bits: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the smallest identity in its connected component."""
    deduplicated = fingerprinted.groupBy("fingerprint").agg(
        F.min("identity").alias("first")
    )
    deduplicated = materialize_step(
        repartition_without_coalescing(deduplicated, "first")
    )
    edges = link_fingerprints(deduplicated, most_bits).select(
        *(F.col(name).cast("string") for name in ("a", "b"))
    )
    components = connected_components(edges).select(
        F.col("node").cast("long").alias("fingerprint"), "component"
    )
    linked = materialize_step(deduplicated.join(components, "fingerprint"))
    linked = skew_join(
        linked,
        linked.groupBy("component").agg(F.min("first").alias("leader")),
        "component",
    )
    with_representatives = deduplicated.join(
        linked.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return with_representatives.select(
        "fingerprint", F.coalesce("leader", "first").alias("leader")
    )


def find_near_copies(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    most_bits: int = golay.MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Group near-duplicate documents, returning ``doc_id, fingerprint, component_id`` for each row.

    Fingerprints match if their Hamming distance is at most ``most_bits``. Shingles are ASCII-lowercased and weighted by
    frequency; a text with fewer than ``shingle_words`` words is a single shingle. Null, empty and blank texts have
    fingerprint 0 and are matched like any other. ``component_id`` is the smallest id in the connected component, and is
    null only if every id in the component is null.
    """
    fingerprinted = _compute_fingerprints(documents, shingle_words)
    grouped = skew_join(
        fingerprinted,
        _component_representatives(fingerprinted, most_bits),
        "fingerprint",
    )
    return grouped.select(
        "identity.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_copies(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    most_bits: int = golay.MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate each ``find_near_copies`` group to exactly one row with the smallest id, preserving all columns."""
    fingerprinted = _compute_fingerprints(documents, shingle_words)
    grouped = skew_join(
        fingerprinted,
        _component_representatives(fingerprinted, most_bits),
        "fingerprint",
    )
    identity_counts = grouped.groupBy(
        "identity", (F.col("identity") == F.col("leader")).alias("tied")
    ).count()
    return drop_duplicate_documents(
        documents, identity_counts.filter(~F.col("tied") | (F.col("count") > 1))
    )
