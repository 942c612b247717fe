"""Tests for quality signal counts and for outlier fences per language and source."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest

from matchlake.llm.quality import (
    SIGNALS,
    QualityPolicy,
    Signal,
    drop_low_quality,
    evaluate_quality,
    quality_fences,
)
from tests.llm.corpus import make_edge_case_documents, generate_text, table, words_of
from tests.support.compare import collect_dicts, collect_sorted_tuples

COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_and_base_rules_match_reference(spark):
    texts = [
        "a a a a",
        "x\n \nx\n \nx \nx\r\n#<é>",
        generate_text(1, 49),
        generate_text(1, 50),
        "x y z " * 10 + generate_text(2, 30),
    ]
    documents = [*enumerate(texts, 100), *make_edge_case_documents()]
    result_df = evaluate_quality(table(spark, documents))
    assert collect_sorted_tuples(result_df, *COLUMNS) == sorted(
        ((i, *reference_counts(text)) for i, text in documents), key=repr
    )
    assert result_df.filter("kept AND base_failed OR kept IS NULL").isEmpty()


def test_outlier_detection_depends_on_language_and_source(spark):
    def generate_markup_text(seed: int) -> str:
        return generate_text(seed, 80).replace(" ", "* ")

    rows = [(generate_text(i, 80), "xx", "news", True) for i in range(90)]
    rows += [(generate_markup_text(i), "xx", "forum", True) for i in range(20)]
    rows += [(generate_markup_text(i), None, None, True) for i in range(20)]
    rows += [(generate_text(i, 80), "yy", "news", True) for i in range(160)]
    rows += [
        (generate_markup_text(0), "xx", "news", False),
        (generate_text(0, 80).upper(), "xx", "news", False),
        (generate_markup_text(0), "xx", "small source", False),
        (generate_markup_text(0), None, "small source", True),
        (generate_markup_text(0), "rare language", "forum", False),
    ]
    texts, langs, sources, expected_kept = zip(*rows)
    documents_df = table(spark, enumerate(texts), lang=langs, source=sources)
    policy = QualityPolicy(borrowed=20)
    results = evaluate_quality(documents_df, policy).orderBy("doc_id").collect()
    assert tuple(row.kept for row in results) == expected_kept
    assert [row.breaches for row in results[-5:-3]] == [["symbols"], ["capitals"]]
    filtered_df = drop_low_quality(documents_df, policy)
    assert filtered_df.dtypes == documents_df.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        row.doc_id for row in results if row.kept
    ]


def compute_signal_ratio(row: dict, signal: Signal, deviations: float = 0.0) -> float:
    return (
        row[signal.count] + 1 + deviations * math.sqrt(row[signal.count] + 1)
    ) / row[signal.per]


def compute_exact_fence(
    rows: list[dict], lang: str, source: str, signal: Signal, policy: QualityPolicy
) -> tuple[float, float]:
    """Compute the lower and upper fence from exact quantiles, weighting each value by its contribution to the group."""
    weights = Counter()
    for group_filter in {}, {"lang": lang}, {"lang": lang, "source": source}:
        weights = Counter(
            {
                value: n * policy.borrowed / weights.total()
                for value, n in weights.items()
            }
        )
        weights.update(
            compute_signal_ratio(row, signal)
            for row in rows
            if group_filter.items() <= row.items()
        )
    cumulative = list(
        zip(sorted(weights), accumulate(weights[value] for value in sorted(weights)))
    )
    p10, p25, median, p75, p90 = (
        next(value for value, n in cumulative if n >= q * cumulative[-1][1])
        for q in (0.1, 0.25, 0.5, 0.75, 0.9)
    )
    return tuple(
        quartile
        * (decile / median if quartile == median else (quartile / median) ** 2)
        ** policy.spreads
        for quartile, decile in ((p25, p10), (p75, p90))
    )


def test_fences_and_filter_results_match_exact_quantiles_across_group_sizes(spark):
    rng = random.Random(7)
    policy = QualityPolicy(spreads=1.0, deviations=0.5, borrowed=7.3)
    sizes = {
        ("xx", "news"): 210,
        ("xx", "forum"): 90,
        ("xx", None): 3,
        ("yy", "news"): 30,
        (None, "lone"): 1,
    }
    groups = [group for group, size in sizes.items() for _ in range(size)]
    symbol_counts = [
        int(rng.lognormvariate(3 if source == "forum" else 0, 1))
        for _, source in groups
    ]
    texts = [
        generate_text(i, rng.randint(50, 300)).replace(" ", " # ", n)
        for i, n in enumerate(symbol_counts)
    ]
    documents_df = table(
        spark, enumerate(texts), **dict(zip(("lang", "source"), zip(*groups)))
    )
    results = collect_dicts(evaluate_quality(documents_df, policy))
    rows = [
        row | dict(zip(("lang", "source"), groups[row["doc_id"]]))
        for row in results
        if not row["base_failed"]
    ]

    tolerance = (3 + 4 * policy.spreads) * policy.relative_error
    exact_fences = {
        (*group, signal.name): compute_exact_fence(rows, *group, signal, policy)
        for group in sizes
        for signal in SIGNALS
    }
    fences = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(quality_fences(documents_df, policy))
    }
    assert fences == {
        key: pytest.approx(fence, rel=tolerance) for key, fence in exact_fences.items()
    }
    assert fences["xx", "forum", "symbols"][1] > 5 * fences["xx", "news", "symbols"][1]

    def is_within_fences(row: dict, slack: float) -> bool:
        limits = [
            (signal, *exact_fences[row["lang"], row["source"], signal.name])
            for signal in SIGNALS
        ]
        return all(
            compute_signal_ratio(row, signal, -policy.deviations) <= high * slack
            and compute_signal_ratio(row, signal, policy.deviations)
            >= signal.two_sided * low / slack
            for signal, low, high in limits
        )

    unambiguous = [
        row
        for row in rows
        if is_within_fences(row, 1 - tolerance) == is_within_fences(row, 1 + tolerance)
    ]
    assert [row["kept"] for row in unambiguous] == [
        is_within_fences(row, 1) for row in unambiguous
    ]
    assert (
        len(unambiguous) > 0.95 * len(rows)
        and sum(not row["kept"] for row in unambiguous) > 3
    )


def test_fences_are_inclusive_and_fall_back_to_deciles_when_quartiles_are_equal(spark):
    capital_counts = {"alike": [3] * 19 + [4], "tailed": [3] * 16 + [7] * 2 + [8, 30]}
    rows = [(source, n) for source, counts in capital_counts.items() for n in counts]
    texts = [
        "".join(f"W{i} " for i in range(n)) + generate_text(0, 80 - n) for _, n in rows
    ]
    documents_df = table(spark, enumerate(texts), source=[source for source, _ in rows])
    policy = QualityPolicy(
        signals=[Signal("capitals", "n_capital_words", "n_words")],
        spreads=1,
        deviations=0,
        borrowed=0,
    )
    rejected_df = evaluate_quality(documents_df, policy).filter("NOT kept")
    assert sorted(rows[row.doc_id] for row in rejected_df.collect()) == [
        ("alike", 4),
        ("tailed", 8),
        ("tailed", 30),
    ]


def test_filter_plan_evaluates_counting_udf_once(spark, capsys):
    drop_low_quality(table(spark, make_edge_case_documents()[:8])).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_filter_results_match_sample_labels(spark, samples):
    documents_df, labels_df = (
        spark.read.parquet(f"{samples}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    result_df = (
        evaluate_quality(documents_df)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        result_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
