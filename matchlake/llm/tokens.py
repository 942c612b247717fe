"""Tokenize texts word by word, caching token ids to avoid re-encoding repeated words.

Ids are stored as binary values of little-endian unsigned 32-bit integers, which Spark transfers far faster than arrays.
Encoding is also available as a batch transform. Transforms chained in one task share a Python worker and its memory.
"""

import ctypes
import os
import platform
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, filterfalse, islice
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchlake.llm import arrays
from matchlake.llm.columns import WHITE_SPACE, select_texts

ID_TYPE = np.dtype("<u4")
ENCODED_SCHEMA = "doc_id long, ids binary"

_WORD_CACHE_SIZE = 500_000
_WORDS_PER_CALL = 256
# Plain words consist of letters from the Latin, Greek and Cyrillic blocks, optionally followed by this punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_PUNCTUATION = "!#$%&*,.:;?"

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class WordEncoder(Protocol):
    """A tokenizer that encodes a text as the concatenation of its words' token ids."""

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened words and each text's offsets into them."""

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each word's offsets into them."""


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def token_count(ids_col: str = "ids") -> Column:
    return (F.octet_length(ids_col) / ID_TYPE.itemsize).cast("long")


def _encode_words(
    words: pa.Array, encoder: WordEncoder, cache: dict[str, bytes]
) -> pa.Array:
    dict_array = words.dictionary_encode()
    distinct_words = arrays.as_numpy(dict_array.dictionary)
    encoded = np.fromiter(map(cache.get, distinct_words), object, len(distinct_words))
    misses = np.flatnonzero(np.equal(encoded, None))
    if len(misses):
        ids, offsets = encoder.encode(distinct_words[misses].tolist())
        offsets = offsets * ID_TYPE.itemsize
        encoded[misses] = np.fromiter(
            arrays.slice_bytes(ids.astype(ID_TYPE), offsets[:-1], offsets[1:]),
            object,
            len(misses),
        )
        cache.update(
            islice(
                zip(distinct_words[misses], encoded[misses], strict=True),
                _WORD_CACHE_SIZE - len(cache),
            )
        )
    return pa.array(encoded, pa.binary()).take(dict_array.indices)


def _release_spare_memory() -> None:
    """Release unused memory held by the worker's allocators to make room for the word cache."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def make_encoding_transform(
    spark: SparkSession, definition: str, encoder_factory: Callable[[str], WordEncoder]
) -> BatchTransform:
    """Create a batch transform from ``doc_id, text`` to ``doc_id, ids``.

    ``encoder_factory`` builds the encoder from the tokenizer's JSON definition. A worker reuses its copy of a broadcast
    value across tasks, so that copy holds the encoder and a cache of the first words seen, which include the frequent
    ones.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": definition, "known": {}}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_spare_memory()
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = encoder_factory(worker_state["definition"])
        for chunk in arrays.text_chunks(batches):
            words, offsets = worker_state["encoder"].split(chunk["text"])
            ids = arrays.concat_groups(
                _encode_words(words, worker_state["encoder"], worker_state["known"]),
                offsets,
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})
        _release_spare_memory()

    return encode_batches


class _LibraryEncoder:
    """A word encoder backed by a ``tokenizers`` tokenizer that discards whitespace.

    The library spends most of its time on normalization and pre-tokenization. For plain words, the result can be
    derived per character, so a fast path passes them directly to the model. All other words use the full pipeline.
    """

    def __init__(self, definition: str):
        # Spark gives each task one core, so the library's own threads would only compete for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = {
            ord(char): pieces[0]
            for char in _LETTERS + _PUNCTUATION
            if len(pieces := self._pieces(char)) == 1
        }
        self._plain_word = re.compile(self._plain_pattern())

    def _pieces(self, word: str) -> list[str]:
        """Normalize and pre-tokenize a word into the pieces that the model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        word = word if normalizer is None else normalizer.normalize_str(word)
        return (
            [word]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(word)]
        )

    def _plain_pattern(self) -> str:
        """Build a regex that captures a plain word's letters and trailing punctuation.

        The regex never matches if the tokenizer might split or normalize such words differently from the fast path.
        """
        runs = [
            "".join(char for char in charset if ord(char) in self._spellings)
            for charset in (_LETTERS, _PUNCTUATION)
        ]
        pattern = "".join(f"([{run}]*+)" for run in runs)
        matches_tokenizer = all(
            self._pieces("".join(probe))
            == [run.translate(self._spellings) for run in probe]
            for probe in (
                runs,
                [run[::-1] for run in runs],
                [run[:1] * 9 for run in runs],
            )
        )
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return (
            pattern
            if matches_tokenizer
            and not any(re.fullmatch(pattern, token) for token in added_tokens)
            else "(?!)"
        )

    def _encode_each(self, texts: Iterable[str]) -> Iterator[list[int]]:
        for batch in batched(texts, _WORDS_PER_CALL):
            yield from (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    list(batch), add_special_tokens=False
                )
            )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return arrays.split_words(texts)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spellings
        match_plain = self._plain_word.fullmatch
        fallback_ids = self._encode_each(filterfalse(match_plain, words))
        ids, offsets = [], [0]
        for match in map(match_plain, words):
            if match:
                ids += [
                    token.id
                    for run in match.groups()
                    if run
                    for token in tokenize(run.translate(char_map))
                ]
            else:
                ids += next(fallback_ids)
            offsets.append(len(ids))
        return np.array(ids, ID_TYPE), np.array(offsets)

    def drops_white_space(self) -> bool:
        probe = f" It's{WHITE_SPACE}2  words, or more.\n"
        return np.array_equal(
            self.encode(probe.split())[0], *self._encode_each([probe])
        )


def make_word_tokenizer_transform(
    spark: SparkSession, tokenizer_path: str
) -> BatchTransform:
    """Create the batch transform used by ``tokenize_words``."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if not _LibraryEncoder(definition).drops_white_space():
        raise ValueError(
            f"{tokenizer_path} encodes white space, so it cannot be applied word by word"
        )
    return make_encoding_transform(spark, definition, _LibraryEncoder)


def tokenize_words(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id, ids`` for each row, using a tokenizer that discards whitespace.

    No special tokens, padding or truncation are applied. Null, empty and blank texts produce no ids. For byte-level
    tokenizers, see ``bpe.encode``.
    """
    return select_texts(documents).mapInArrow(
        make_word_tokenizer_transform(documents.sparkSession, tokenizer_path),
        ENCODED_SCHEMA,
    )
