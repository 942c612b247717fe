"""Speculative byte-level BPE: tokenize by longest match, and fall back to exact merging for words that fail validation.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to itself, which can be
checked from the two tokens' merge histories (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
Matching and validation are vectorized over all new words in a batch. Neither encoding nor decoding shuffles.
"""

import heapq
import json
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from matchlake.llm import arrays
from matchlake.llm.columns import WHITE_SPACE, select_texts
from matchlake.llm.tokens import (
    ENCODED_SCHEMA,
    ID_TYPE,
    BatchTransform,
    make_encoding_transform,
)

# Vocabulary files map printable Latin-1 bytes to themselves, and all other bytes to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_CHARACTER = np.array(
    [*range(256), *sorted(set(range(256)) - set(_PRINTABLE))], np.uint8
)

_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE.encode()))
_NO_MERGE_RANK = np.iinfo(np.int32).max


def _tokens_to_bytes(tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Convert strings in the byte-level alphabet to a flat byte array and its offsets."""
    code_points = np.frombuffer("".join(tokens).encode("utf-32-le"), "<u4")
    return _BYTE_OF_CHARACTER[code_points], arrays.lengths_to_bounds(
        np.fromiter(map(len, tokens), np.int64)
    )


def _read_tokenizer_definition(path: str) -> str:
    """Return a tokenizer file's raw JSON, raising ``ValueError`` unless it defines plain byte-level BPE."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tok = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tok.get("add_prefix_space"),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
        *(set(token["content"]) & set(WHITE_SPACE) for token in config["added_tokens"]),
    ]
    if (
        model["type"] != "BPE"
        or pre_tok.get("type") != "ByteLevel"
        or not pre_tok["use_regex"]
        or any(unsupported)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


class _PairTable:
    """A vectorized lookup table from integer pairs to integers."""

    def __init__(self, entries: dict[tuple[int, int], int], default: int):
        keys = np.fromiter((a << 32 | b for a, b in entries), np.int64)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._values = np.append(
            np.fromiter(entries.values(), np.int64)[order], default
        )

    def get(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a << 32 | b
        indices = np.searchsorted(self._keys, keys)
        return self._values[np.where(self._keys[indices] == keys, indices, -1)]


class Merges:
    """A BPE vocabulary and its merge rules. Each merge must produce a new token from two earlier ones."""

    def __init__(self, vocab: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        size = max(vocab.values()) + 1
        self._of_byte = np.array([vocab[bytes([byte])] for byte in range(256)])
        self._ranks = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self._rank_table = _PairTable(self._ranks, _NO_MERGE_RANK)
        self._made_by = [vocab[a + b] for a, b in merges]
        merged_ids = np.array(self._made_by, np.int64)
        ranks = np.arange(len(merges))
        if len(set(self._made_by)) < len(merges):
            raise ValueError("two merges make the same token")
        left, right = np.array(list(self._ranks), np.int64).reshape(-1, 2).T
        self._born = np.full(size, -1)
        self._left = np.arange(size)
        self._right = np.arange(size)
        self._born[merged_ids], self._left[merged_ids], self._right[merged_ids] = (
            ranks,
            left,
            right,
        )
        if (np.maximum(self._born[left], self._born[right]) > ranks).any():
            raise ValueError("a merge uses a token that only a later one makes")

        # BPE never emits some tokens because another merge consumes their bytes first. Exclude them from matching.
        reachable = np.isin(np.arange(size), self._of_byte)
        for token, a, b, is_compatible in zip(
            merged_ids, left, right, self.compatible(left, right, ranks), strict=True
        ):
            reachable[token] = is_compatible and reachable[a] and reachable[b]
        edges, terminals = {}, {}
        for token_bytes, token in vocab.items():
            node = 0
            for byte in token_bytes:
                node = edges.setdefault((node, byte), len(edges) + 1)
            terminals[node] = token if reachable[token] else -1
        self._trie = _PairTable(edges, 0)
        self._token_at = np.full(len(edges) + 1, -1)
        self._token_at[list(terminals)] = list(terminals.values())

    def propose(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word by greedy longest match and return the start offsets and token ids."""
        size = len(data)
        word_ends = np.repeat(bounds[1:], np.diff(bounds))
        match_ids = np.zeros(size, np.int64)
        jumps = np.full(size + 1, size)
        starts = np.arange(size)
        nodes = np.zeros(size, np.int64)
        depth = 0
        while len(starts):
            nodes = self._trie.get(nodes, data[starts + depth])
            depth = depth + 1
            found = self._token_at[nodes] >= 0
            match_ids[starts[found]], jumps[starts[found]] = (
                self._token_at[nodes[found]],
                starts[found] + depth,
            )
            active = (nodes > 0) & (starts + depth < word_ends[starts])
            starts, nodes = starts[active], nodes[active]

        # Follow the matches from each word's start by pointer doubling, so long words need few passes.
        jumps[:-1][jumps[:-1] == word_ends] = size
        visited = np.zeros(size + 1, bool)
        visited[bounds] = True
        while not visited[targets := jumps[visited]].all():
            visited[targets], jumps = True, jumps[jumps]
        return np.flatnonzero(visited[:-1]), match_ids[visited[:-1]]

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary no merge ranked below ``limit`` would cross.

        Undoes the merges on either side of the boundary, latest first. The newly adjacent subtokens must not have a
        merge that precedes the one just undone. On equal ranks, the leftmost merge applies first.
        """
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        while len(pairs):
            crosses_boundary = self._rank_table.get(left, right) < limit
            is_compatible[pairs[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(self._born[left], self._born[right]) >= 0
            )
            pairs = pairs[active]
            left = left[active]
            right = right[active]
            undo_left = self._born[left] > self._born[right]
            limit = np.where(undo_left, self._born[left], self._born[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def merge_exactly(self, tokens: list[int]) -> list[int]:
        """Apply the merges in rank order to one word's tokens, in place. Consumed tokens are replaced with -1."""
        size, get_rank = len(tokens), self._ranks.get
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 1))
        heap = [
            (rank, i)
            for i, rank in enumerate(map(get_rank, pairwise(tokens)))
            if rank is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = next_idx[i]
            if j == size or get_rank((tokens[i], tokens[j])) != rank:
                continue
            tokens[i], tokens[j] = self._made_by[rank], -1
            next_idx[i], prev_idx[next_idx[j]] = next_idx[j], i
            for a, b in (prev_idx[i], i), (i, next_idx[i]):
                if (
                    a >= 0
                    and b < size
                    and (rank := get_rank((tokens[a], tokens[b]))) is not None
                ):
                    heapq.heappush(heap, (rank, a))
        return tokens

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Encode the words and return the id of the token starting at each byte offset, or -1 where none starts."""
        starts, proposed = self.propose(data, bounds)
        word_ids = arrays.parent_indices(bounds)[starts]
        pair_idx = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed_words = np.unique(
            word_ids[
                pair_idx[~self.compatible(proposed[pair_idx], proposed[pair_idx + 1])]
            ]
        )
        tokens = np.full(len(data), -1)
        tokens[starts] = proposed
        lengths = np.diff(bounds)[failed_words]
        fallback_idx = arrays.concat_ranges(bounds[failed_words], lengths)
        byte_tokens = self._of_byte[data[fallback_idx]].tolist()
        words = (
            byte_tokens[start:end]
            for start, end in pairwise(arrays.lengths_to_bounds(lengths).tolist())
        )
        tokens[fallback_idx] = [
            token for word in words for token in self.merge_exactly(word)
        ]
        return tokens


class _SpeculativeEncoder:
    """Splits text on special tokens, pre-tokenizes the rest, and applies BPE within each pre-token."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        data, bounds = _tokens_to_bytes(list(vocab))
        raw = dict(
            zip(vocab, arrays.slice_bytes(data, bounds[:-1], bounds[1:]), strict=True)
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._merges = Merges(
            {raw[token]: vocab[token] for token in raw},
            [(raw[a], raw[b]) for a, b in pairs],
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at the start of each whitespace run, a boundary that no token spans.

        Non-ASCII whitespace has the UTF-8 lead byte C2 (two bytes) or E1 to E3 (three bytes), so texts are never split
        directly after a character with one of those lead bytes.
        """
        data, bounds = arrays.flatten_bytes(texts)
        is_space = _IS_SPACE[data]
        splits = np.flatnonzero(is_space[1:] > is_space[:-1]) + 1
        lead2, lead3 = (data[np.maximum(splits - offset, 0)] for offset in (2, 3))
        is_split = np.zeros(len(data) + 1, bool)
        is_split[splits[(lead2 != 0xC2) & ((lead3 < 0xE1) | (lead3 > 0xE3))]] = (
            is_split[bounds]
        ) = True
        splits = np.flatnonzero(is_split)
        return arrays.binary_array(data, splits).cast(pa.string()), np.searchsorted(
            splits, bounds
        )

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pre_tokens = []
        special_ids_by_index = {}
        word_bounds = [0]
        for word in words:
            for part in self._specials.split(word):
                if part in self._special_ids:
                    # Reserve the special token's position with an arbitrary one-byte placeholder.
                    special_ids_by_index[len(pre_tokens)] = self._special_ids[part]
                    pre_tokens.append("!")
                else:
                    pre_tokens += [
                        pre_token
                        for pre_token, _ in self._splitter.pre_tokenize_str(part)
                    ]
            word_bounds.append(len(pre_tokens))
        data, bounds = _tokens_to_bytes(pre_tokens)
        tokens = self._merges.encode(data, bounds)
        tokens[bounds[list(special_ids_by_index)]] = list(special_ids_by_index.values())
        return (
            tokens[tokens >= 0],
            arrays.lengths_to_bounds(tokens >= 0)[bounds[word_bounds]],
        )


def _encoding_step(spark: SparkSession, tokenizer_path: str) -> BatchTransform:
    return make_encoding_transform(
        spark, _read_tokenizer_definition(tokenizer_path), _SpeculativeEncoder
    )


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each document and return ``doc_id, ids``.

    Matches the tokenizers library with no padding, truncation or automatically added special tokens. A special token
    that appears literally in the text is encoded as its id. Null and empty texts produce no ids.
    """
    return select_texts(documents).mapInArrow(
        _encoding_step(documents.sparkSession, tokenizer_path), ENCODED_SCHEMA
    )


def _decoding_step(spark: SparkSession, tokenizer_path: str) -> BatchTransform:
    config = json.loads(_read_tokenizer_definition(tokenizer_path))
    vocab = config["model"]["vocab"]
    data, bounds = _tokens_to_bytes(list(vocab))
    bytes_by_id = dict(
        zip(
            vocab.values(),
            arrays.slice_bytes(data, bounds[:-1], bounds[1:]),
            strict=True,
        )
    )
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    unknown_id = max(bytes_by_id) + 1
    broadcast_vocab = spark.sparkContext.broadcast(
        pa.array([bytes_by_id.get(i, b"") for i in range(unknown_id + 1)])
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, byte_bounds = arrays.flatten_bytes(batch["ids"])
            tokens = broadcast_vocab.value.take(
                np.minimum(ids.view(ID_TYPE), unknown_id)
            )
            yield batch.append_column(
                "text", arrays.concat_groups(tokens, byte_bounds // ID_TYPE.itemsize)
            )

    return decode_batches


def _decode_rows(df: DataFrame, transform: BatchTransform) -> DataFrame:
    decoded = df.mapInArrow(transform, f"{ENCODED_SCHEMA}, text binary")
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``doc_id, ids`` rows to ``doc_id, ids, text``, keeping special tokens in the text.

    Null ids decode to an empty string, out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    df = encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids")
    return _decode_rows(df, _decoding_step(encoded.sparkSession, tokenizer_path))


def encode_and_decode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run the ``encode`` and ``decode`` round trip in a single Python worker per task."""
    encoder, decoder = (
        factory(documents.sparkSession, tokenizer_path)
        for factory in (_encoding_step, _decoding_step)
    )
    return _decode_rows(
        select_texts(documents), lambda batches: decoder(encoder(batches))
    )
