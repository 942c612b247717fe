"""Tests for language model scores against a dict-based Kneser-Ney reference whose probabilities sum to 1."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from matchlake.llm import language_model, lookups
from matchlake.llm.language_model import discounts, score_texts, train_language_model
from matchlake.sources.scratch import get_scratch_root
from tests.llm.corpus import (
    split_lowercase_words,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support.compare import assert_same_rows, collect_sorted_tuples

START, END = "<start of text>", "<end of text>"


class ReferenceLanguageModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.words = Counter(
            token for text in texts for token in [*split_lowercase_words(text), END]
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            self.discounts[length] = [
                0,
                *discounts([list(counts.values()).count(n) for n in (1, 2, 3, 4)]),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(successors.values()),
                sum(
                    self.discounts[len(context) + 1][min(n, 3)]
                    for n in successors.values()
                ),
            )
            for context, successors in self.followers.items()
        }

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + split_lowercase_words(text) + [END]
        return list(zip(*(tokens[i:] for i in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        backoff_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.words) + 1)
        )
        if ngram[:-1] not in self.sums:
            return backoff_prob
        count, (total, discount_mass) = (
            self.followers[ngram[:-1]].get(ngram[-1], 0),
            self.sums[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * backoff_prob
        ) / total

    def row(self, doc_id: int | None, text: str | None) -> dict:
        ngrams, n = self.ngrams(text), self.words.total()
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return {
            "doc_id": doc_id,
            "n_tokens": len(ngrams),
            "n_known": sum(ngram[-1] in self.words for ngram in ngrams),
            "train_tokens": n,
            "base_score": sum(
                math.log10((self.words[ngram[-1]] + 1) / (n + len(self.words) + 1))
                for ngram in ngrams
            ),
            "score": score,
            "perplexity": 10 ** (-score / len(ngrams)),
        }


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts([100, 50, 20, 10]) == pytest.approx([0.5, 1.4, 2.0])
    assert discounts([5, 0, 0, 0]) == discounts([1, 1, 50, 1]) == [0.5, 1.0, 1.5]


def test_probabilities_sum_to_one_for_any_context():
    model = ReferenceLanguageModel([generate_text(i, 500) for i in range(9)], 3)
    for context in (
        (START, START),
        ("ka", "lo"),
        ("never seen", "ka"),
        model.ngrams(generate_text(0, 500))[9][:2],
    ):
        assert sum(
            model.probability((*context, word)) for word in [*model.words, "never seen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "box_bytes"), [(1, 1 << 20), (3, 10_000), (4, 1 << 20)]
)
def test_scores_match_reference_model(
    spark, tmp_path, several_shuffles, order, box_bytes
):
    documents = make_edge_case_documents() + [(99, "Words NEVER met")]
    train_docs = documents[2:-1]
    model_dir = str(tmp_path / "model")
    train_language_model(table(spark, train_docs), model_dir, order, box_bytes)
    model = ReferenceLanguageModel([text for _, text in train_docs], order)
    assert_same_rows(
        score_texts(table(spark, documents), model_dir),
        [model.row(*row) for row in documents],
    )
    with pytest.raises(FileExistsError):
        train_language_model(table(spark, train_docs), model_dir)


def test_sharded_scoring_matches_reference_when_model_exceeds_mmap_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookups, "SHARD_BYTES", 100_000)
    monkeypatch.delattr(lookups, "_mapped_whole")
    documents = make_edge_case_documents() + [(99, "Words NEVER met")]
    train_docs = documents[2:-1]
    model_dir = str(tmp_path / "model")
    train_language_model(
        table(spark, train_docs), model_dir, box_bytes=100_000, most_mapped_bytes=1_000
    )
    model = ReferenceLanguageModel([text for _, text in train_docs], 3)
    scores_df = score_texts(table(spark, documents), model_dir, 1_000)
    assert_same_rows(scores_df, [model.row(*row) for row in documents])


@pytest.fixture
def new_steps(spark):
    """Return a function that counts the intermediate tables created during the test that are still on disk."""
    scratch_dir = Path(get_scratch_root(spark))
    existing = set(scratch_dir.glob("step-*"))
    return lambda: len(set(scratch_dir.glob("step-*")) - existing)


def test_training_counts_in_passes_and_deletes_consumed_tables(
    spark, tmp_path, monkeypatch, new_steps
):
    original_store = language_model._store
    table_counts = []
    monkeypatch.setattr(language_model, "_BOXES_PER_PASS", 4, raising=False)
    monkeypatch.setattr(
        language_model,
        "_store",
        lambda *args: (table_counts.append(new_steps()), original_store(*args)),
    )
    texts = [*(generate_text(i, 200) for i in range(8)), "la " * 300, None]
    model_dir = str(tmp_path / "model")
    train_language_model(
        table(spark, enumerate(texts)),
        model_dir,
        box_bytes=len("".join(texts[:-1]).encode()) // 5,
    )
    assert table_counts == [1, 5, 4, 3, 2, 1] and not new_steps()
    model = ReferenceLanguageModel(texts, 3)
    scores_df = score_texts(table(spark, enumerate(texts)), model_dir)
    assert_same_rows(scores_df, [model.row(*row) for row in enumerate(texts)])


def test_sharded_scoring_retains_only_per_batch_score_tables(
    spark, tmp_path, monkeypatch, new_steps
):
    documents = [
        *((i, generate_text(i, 200)) for i in range(12)),
        (3, generate_text(3, 200)),
        (None, "Words NEVER met"),
        (20, None),
    ]
    train_docs = documents[2:-2]
    model_dir = tmp_path / "model"
    train_language_model(
        table(spark, train_docs), str(model_dir), order=2, box_bytes=2_000
    )
    monkeypatch.setattr(
        lookups,
        "SHARD_BYTES",
        sum(len((text or "").encode()) for _, text in documents) // 40,
    )
    monkeypatch.setattr("matchlake.llm.parcels.FAN_OUT", 8)
    unigram_bytes = sum(file.stat().st_size for file in model_dir.glob("model-[01]/*"))
    model = ReferenceLanguageModel([text for _, text in train_docs], 2)
    scores_df = score_texts(table(spark, documents), str(model_dir), unigram_bytes)
    assert (
        new_steps() == len({Path(file).parent for file in scores_df.inputFiles()}) == 2
    )
    assert_same_rows(scores_df, [model.row(*row) for row in documents])


def test_model_in_unmounted_directory_learns_word_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lookups, "mounted_path", lambda folder: None)
    rng = random.Random(4)
    phrases = [generate_text(i, 6) for i in range(30)]
    model_dir = str(tmp_path / "distributed-model")
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(41)]
    held_out = split_lowercase_words(texts.pop())
    train_language_model(table(spark, enumerate(texts)), model_dir)
    eval_df = table(
        spark,
        [(0, " ".join(held_out)), (1, " ".join(rng.sample(held_out, len(held_out))))],
    )
    original, shuffled = score_texts(eval_df, model_dir).orderBy("doc_id").collect()
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert 10 * original.perplexity < shuffled.perplexity


def test_missing_file_is_not_treated_as_empty_bucket(spark, tmp_path):
    train_texts = ["la " * 30]
    eval_docs = [(1, f"la la {generate_text(1, 200)} la")]
    model_dir = tmp_path / "model"
    train_language_model(
        table(spark, enumerate(train_texts)), str(model_dir), order=2, box_bytes=8
    )
    scores_df = score_texts(table(spark, eval_docs), str(model_dir))
    assert_same_rows(
        scores_df, [ReferenceLanguageModel(train_texts, 2).row(*eval_docs[0])]
    )
    max(
        (model_dir / "model-2").iterdir(), key=lambda file: file.stat().st_size
    ).unlink()
    with pytest.raises(PythonException, match="FileNotFoundError"):
        score_texts(table(spark, eval_docs), str(model_dir)).collect()


def test_model_trained_on_empty_input_scores_zero(spark, tmp_path):
    train_language_model(table(spark, []), str(tmp_path / "model"))
    assert collect_sorted_tuples(
        score_texts(table(spark, [(1, "a b")]), str(tmp_path / "model"))
    ) == [(1, 3, 0, 0, 0.0, 0.0, 1.0)]


def test_rejects_incompatible_model_format(spark, tmp_path):
    (tmp_path / "summary.json").write_text('{"name": "model", "summary": {}}')
    with pytest.raises(ValueError, match="train it again"):
        score_texts(table(spark, [(1, "a b")]), str(tmp_path))
