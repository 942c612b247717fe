"""Compare the reports, including digests, with reference implementations on a sample corpus and a very large document."""

import hashlib
import re
import zlib
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchlake.llm import queries
from matchlake.llm.arrays import CHUNK_BYTES
from tests.llm.corpus import generate_text, words_of
from tests.llm.test_copies import (
    find_near_duplicate_pairs,
    find_connected_components,
    reference_fingerprint,
)
from tests.llm.test_language_model import ReferenceLanguageModel
from tests.llm.test_quality import COLUMNS, reference_counts
from tests.llm.test_repeats import reference_repeat_removal
from tests.llm.test_tokens import as_bytes, reference_token_ids
from tests.support.compare import assert_same_rows, stored, collect_sorted_tuples


@pytest.fixture(scope="module", params=["sample", "huge"])
def folder(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(request.getfixturevalue("samples") / "sf0.01")
    # The text and its password are synthetic. The other documents duplicate passages from the end of this text.
    long_words = re.sub(
        r"\w+", lambda match: "'".join([match[0]] * 7), generate_text(1, 100_000)
    )
    huge_text = f"{long_words} {generate_text(2, 80)} password=hunter2hunter2"
    assert len(huge_text.encode()) > CHUNK_BYTES
    texts = [generate_text(2, 80), huge_text, huge_text[-3_000:]]
    data_dir = tmp_path_factory.mktemp("huge")
    rows = [
        {"doc_id": i, "text": text, "lang": "xx", "source": "any"}
        for i, text in enumerate(texts, 2)
    ]
    pq.write_table(pa.Table.from_pylist(rows), data_dir / "documents.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def documents(folder) -> list[tuple[int, str]]:
    return [(row["doc_id"], row["text"] or "") for row in stored(folder, "documents")]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def check(report_df, expected) -> None:
    assert collect_sorted_tuples(report_df) == sorted(expected, key=repr)


def test_packed_pieces(spark, folder, documents, word_tokenizer):
    ids_by_doc = {
        doc_id: ids + as_bytes([1])
        for doc_id, ids in reference_token_ids(word_tokenizer, documents)
    }
    doc_offsets = dict.fromkeys(ids_by_doc, 0)
    total_tokens = 0
    for segment in (
        queries.packed_pieces(spark, folder).orderBy("sequence_id", "offset").collect()
    ):
        assert (segment.start, (segment.sequence_id, segment.offset)) == (
            doc_offsets[segment.doc_id],
            divmod(total_tokens, 2048),
        )
        doc_offsets[segment.doc_id] += segment.length
        total_tokens += segment.length
        assert segment.ids_crc32 == zlib.crc32(
            ids_by_doc[segment.doc_id][
                4 * segment.start : 4 * doc_offsets[segment.doc_id]
            ]
        )
        assert (
            4 * segment.doc_tokens == len(ids_by_doc[segment.doc_id])
            and segment.offset + segment.length <= 2048
        )
    assert doc_offsets == {doc_id: len(ids) // 4 for doc_id, ids in ids_by_doc.items()}


def test_repeated_word_report(spark, folder, documents):
    reference_rows = reference_repeat_removal(
        [(i, tuple(words_of(text))) for i, text in documents], 13, " ".join
    )
    check(
        queries.repeated_word_report(spark, folder),
        [(*counts, sha256(deduped)) for *counts, _, deduped in reference_rows],
    )


def test_repeated_byte_report(spark, folder, documents):
    reference_rows = reference_repeat_removal(
        [(i, text.encode()) for i, text in documents], 50, bytes
    )
    expected = [
        (*counts, len(spans), sha256(deduped))
        for *counts, spans, deduped in reference_rows
    ]
    check(queries.repeated_byte_report(spark, folder), expected)


def test_quality_report(spark, folder, documents):
    check(
        queries.quality_report(spark, folder).select(COLUMNS),
        [(i, *reference_counts(text)) for i, text in documents],
    )


def test_language_model_scores(spark, folder, documents):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in documents
    }
    model = ReferenceLanguageModel(
        [text for doc_id, text in documents if not held_out[doc_id]], 3
    )
    expected = [
        model.row(doc_id, text) | {"held_out": held_out[doc_id]}
        for doc_id, text in documents
    ]
    assert_same_rows(queries.language_model_scores(spark, folder), expected)


def test_token_round_trip(spark, folder, documents, byte_tokenizer):
    encoded = zip(reference_token_ids(byte_tokenizer, documents), documents)
    expected = [
        (i, len(ids) // 4, sha256(ids), sha256(text)) for (i, ids), (_, text) in encoded
    ]
    check(queries.token_round_trip(spark, folder), expected)


def test_exact_copy_report(spark, folder, documents):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        documents, key=lambda document: (-len(document[1]), document[0])
    ):
        groups[sha256("".join(words_of(text)))].append(doc_id)
    expected = [
        (i, ids[0], len(ids), i == ids[0], digest)
        for digest, ids in groups.items()
        for i in ids
    ]
    check(queries.exact_copy_report(spark, folder), expected)


def test_near_copy_report(spark, folder, documents):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in sorted(documents, reverse=True)
    }
    components = find_connected_components(
        set(fingerprints.values()),
        find_near_duplicate_pairs(set(fingerprints.values())),
    )
    min_doc_ids = {
        components[fingerprint]: doc_id for doc_id, fingerprint in fingerprints.items()
    }
    expected = [
        (i, f"{fingerprint % 2**64:016x}", min_doc_ids[components[fingerprint]])
        for i, fingerprint in fingerprints.items()
    ]
    check(queries.near_copy_report(spark, folder), expected)


def test_url_verdicts(spark, samples):
    def build_expected_row(page_id: int, url: str) -> tuple:
        host, slash, rest = re.split("[?#]", url.partition("://")[2])[0].partition("/")
        host, path = host.encode().lower().decode(), slash + rest
        domains = [host.split(".", n)[-1] for n in range(host.count(".") + 1)]
        matching_rules = [
            rule
            for rule in queries.URL_RULES
            if rule.host in domains and path.startswith(rule.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        return page_id, host, path, rule and rule.name, rule and rule.verdict

    data_dir = str(samples / "sf0.01")
    rule_verdicts_df = queries.url_verdicts(spark, data_dir).selectExpr(
        "* EXCEPT (verdict, score)", "nvl2(rule, verdict, NULL)"
    )
    check(
        rule_verdicts_df,
        [
            build_expected_row(page["page_id"], page["url"] or "")
            for page in stored(data_dir, "pages")
        ],
    )


def test_only_hosts_with_unwanted_words_are_blocked_when_no_rule_matches(
    spark, samples
):
    verdicts_df = queries.url_verdicts(spark, str(samples / "sf0.1")).filter(
        "rule IS NULL"
    )
    # In the sample data, only unwanted hostnames contain a hyphen.
    check(
        verdicts_df.selectExpr("host LIKE '%-%'", "verdict").distinct(),
        [(False, "allow"), (True, "block")],
    )
