"""Test that encoding matches the tokenizers library, decoding round-trips, and each token is packed exactly once."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from matchlake.llm import arrays, bpe
from matchlake.llm.packing import assemble_sequences, split_into_segments
from matchlake.llm.tokens import ID_TYPE, _LibraryEncoder, tokenize_words
from tests.llm.corpus import make_edge_case_documents, table
from tests.support.compare import collect_dicts, collect_sorted_tuples


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def reference_token_ids(tokenizer_path: str, documents: list) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        (i, as_bytes(tokenizer.encode(text or "", add_special_tokens=False).ids))
        for i, text in documents
    ]


def make_tokenizer_edge_cases() -> list:
    rng = random.Random(1)
    fragments = [
        *" \t\n\v\x1f\x85\u00a0\u2028\u3000à€ᚃ'sltvedA1²!<|>\u0301İΣ\U00011f04",
        "  ",
        "the",
        "<|endoftext|>",
    ]
    return make_edge_case_documents() + [
        (1000 + i, "".join(rng.choices(fragments, k=rng.randint(1, 25))))
        for i in range(3000)
    ]


def test_bpe_encoding_matches_library_and_round_trips(spark, byte_tokenizer):
    documents = make_tokenizer_edge_cases()
    decoded_df = bpe.decode(
        bpe.encode(table(spark, documents), byte_tokenizer), byte_tokenizer
    )
    expected = [
        (*row, text or "")
        for row, (_, text) in zip(
            reference_token_ids(byte_tokenizer, documents), documents
        )
    ]
    assert collect_sorted_tuples(decoded_df) == sorted(expected, key=repr)


def test_decoding_arbitrary_ids_matches_library(spark, byte_tokenizer):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    id_lists = [
        [50256, 60000, 15496],
        *(rng.choices([64, 127, 102, 162, 245, 172, 253], k=3) for _ in range(99)),
    ]
    encoded_df = spark.createDataFrame(
        [(-1, None), *enumerate(map(as_bytes, id_lists))], "doc_id long, ids binary"
    )
    expected = {-1: ""} | {
        i: tokenizer.decode(ids, skip_special_tokens=False)
        for i, ids in enumerate(id_lists)
    }
    assert (
        dict(bpe.decode(encoded_df, byte_tokenizer).select("doc_id", "text").collect())
        == expected
    )


@settings(deadline=None)
@given(
    st.randoms(),
    st.lists(st.text("ab", min_size=1, max_size=20), min_size=1, max_size=20),
)
def test_candidate_tokens_are_compatible_iff_they_match_reference_bpe(rng, words):
    vocabulary = {bytes([byte]): byte for byte in range(256)}
    merges = []
    mergeable_tokens = [b"a", b"b"]
    for _ in range(12):
        a = rng.choice(mergeable_tokens)
        b = rng.choice(mergeable_tokens)
        if a + b not in vocabulary:
            vocabulary[a + b] = len(vocabulary)
            merges.append((a, b))
            mergeable_tokens.append(a + b)
    model = bpe.Merges(vocabulary, merges)
    for word in words:
        subwords = [letter.encode() for letter in word]
        while ranked_pairs := [
            (merges.index(pair), i)
            for i, pair in enumerate(pairwise(subwords))
            if pair in merges
        ]:
            i = min(ranked_pairs)[1]
            subwords[i : i + 2] = [subwords[i] + subwords[i + 1]]
        expected, word_buffers = [
            vocabulary[subword] for subword in subwords
        ], arrays.flatten_bytes(pa.array([word]))
        candidate_ids = model.propose(*word_buffers)[1]
        assert model.compatible(candidate_ids[:-1], candidate_ids[1:]).all() == (
            candidate_ids.tolist() == expected
        )
        assert [
            token for token in model.encode(*word_buffers) if token >= 0
        ] == expected


def test_tokenize_words_matches_library(spark, word_tokenizer):
    documents = [*make_tokenizer_edge_cases(), (99, "2^3 looks like ^ the separator^")]
    expected = sorted(reference_token_ids(word_tokenizer, documents), key=repr)
    assert (
        collect_sorted_tuples(tokenize_words(table(spark, documents), word_tokenizer))
        == expected
    )


def assert_word_tokens_match_library(tokenizer: Tokenizer, words: list[str]) -> None:
    ids, offsets = _LibraryEncoder(tokenizer.to_str()).encode(words)
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(words, add_special_tokens=False)
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_encoding_matches_library_for_characters_in_any_position(word_tokenizer):
    templates = ("{0}", "{0}{0}", "{0}bc,", "Ab{0}", "Α{0}Σ?!", "é.{0}")
    words = [
        template.format(chr(code_point))
        for code_point in range(0x21, 0x600)
        for template in templates
    ]
    assert_word_tokens_match_library(Tokenizer.from_file(word_tokenizer), words)


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: tokenizer.add_tokens(["ell"]),
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.Prepend("x")),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.BertPreTokenizer()
        ),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
        lambda tokenizer: setattr(
            tokenizer,
            "pre_tokenizer",
            pre_tokenizers.Split(Regex("[A-Z]"), "merged_with_next"),
        ),
    ],
)
def test_encoding_matches_library_with_custom_tokenizer_config(word_tokenizer, change):
    tokenizer = Tokenizer.from_file(word_tokenizer)
    change(tokenizer)
    assert_word_tokens_match_library(
        tokenizer, ["hello", "helloWorld", "Well...", "?!", "a"]
    )


def test_rejects_incompatible_tokenizer(spark, byte_tokenizer, word_tokenizer):
    with pytest.raises(ValueError, match="white space"):
        tokenize_words(table(spark, []), byte_tokenizer)
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(table(spark, []), word_tokenizer)


def test_packs_each_document_once_without_gaps(spark, word_tokenizer):
    documents = make_edge_case_documents()
    segments_df = split_into_segments(
        tokenize_words(table(spark, documents), word_tokenizer), end_id=1, length=100
    )
    sequences = sorted(
        collect_dicts(assemble_sequences(segments_df, length=100)),
        key=lambda row: row["sequence_id"],
    )
    assert [row["sequence_id"] for row in sequences] == list(range(len(sequences)))
    assert {row["n_tokens"] for row in sequences[:-1]} == {100}
    unpacked_docs = []
    for sequence in sequences:
        offset = 0
        for segment in sequence["boundaries"]:
            doc_id, ids = (
                unpacked_docs.pop() if segment["start"] else (segment["doc_id"], b"")
            )
            assert (segment["doc_id"], 4 * segment["start"], segment["offset"]) == (
                doc_id,
                len(ids),
                offset,
            )
            offset += segment["length"]
            unpacked_docs.append(
                (doc_id, ids + sequence["ids"][4 * segment["offset"] : 4 * offset])
            )
        assert offset == sequence["n_tokens"]
    assert Counter(unpacked_docs) == Counter(
        (i, ids + as_bytes([1]))
        for i, ids in reference_token_ids(word_tokenizer, documents)
    )


@pytest.mark.parametrize(
    ("ids", "packed"),
    [([7, 8], [7, 8, 1, 9, 9, 9]), ([7, 8, 7], [7, 8, 7, 1]), (None, [1])],
)
def test_pads_last_sequence_unless_length_is_power_of_two(spark, ids, packed):
    encoded_df = spark.createDataFrame(
        [(1, ids and as_bytes(ids))], "doc_id long, ids binary"
    )
    sequences_df = assemble_sequences(
        split_into_segments(encoded_df, end_id=1, length=6), pad_id=9, length=6
    )
    assert collect_sorted_tuples(sequences_df, "ids") == [(as_bytes(packed),)]
