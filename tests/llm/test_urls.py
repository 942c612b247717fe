"""Tests for hostname word segmentation, URL rule precedence, and classification of unseen hosts."""

import math
import random
import re
from collections import Counter
from functools import cache
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from matchlake.llm import urls
from matchlake.llm.queries import URL_RULES, url_verdicts
from tests.llm.corpus import table
from tests.support.compare import collect_sorted_tuples

# The hostnames in these tests are synthetic and built mostly from these words.
BENIGN_WORDS = "garden river school library recipe museum weather history essex".split()
SPAM_WORDS = "casino poker bonus lucky spins cheap pills".split()
NEUTRAL_WORDS = "online best world daily the".split()
LONG_WORD = "gardenriverlandschaftsschutzgebietsverordnung"


def make_pages_df(spark, page_urls):
    return table(spark, enumerate(page_urls)).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


def segment(pages_df):
    corpus_df = table(
        pages_df.sparkSession,
        [
            (
                0,
                " ".join(
                    BENIGN_WORDS + SPAM_WORDS + NEUTRAL_WORDS * 9 + ["sex", LONG_WORD]
                ),
            ),
            (1, None),
        ],
    )
    return urls.segment_hosts(
        pages_df.select(urls.host_and_path()), urls.count_words(corpus_df)
    )


@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", min_size=1), st.integers(1, 99)),
)
def test_viterbi_finds_most_likely_segmentation(name, counts):
    def compute_likelihood(words: list[str]) -> float:
        return math.prod(counts.get(word, 10.0 ** -len(word)) / 1001 for word in words)

    splits = (
        offsets
        for n in range(len(name))
        for offsets in combinations(range(1, len(name)), n)
    )
    max_likelihood = max(
        compute_likelihood([name[a:b] for a, b in pairwise([0, *offsets, len(name)])])
        for offsets in splits
    )
    actual = urls.viterbi_segment(name, counts, 1000)
    assert "".join(actual) == name and math.isclose(
        compute_likelihood(actual), max_likelihood
    )


def test_segments_hosts_into_words_of_any_length(spark):
    hosts = [
        "TheEssexLibrary.test/",
        "bestsex24-onlinezq.test",
        f"daily{LONG_WORD}world",
        LONG_WORD[:-1],
    ]
    assert collect_sorted_tuples(
        segment(make_pages_df(spark, [f"http://{host}" for host in hosts])), "words"
    ) == [
        (["best", "sex", "online", "zq", "test"],),
        (["daily", LONG_WORD, "world"],),
        (["garden", "river", LONG_WORD[11:-1]],),
        (["the", "essex", "library", "test"],),
    ]


def test_labels_hosts_by_page_content_not_hostname(spark):
    pages = {
        "x://garden/1": ("<p>Poker and more</p>", True),
        "x://garden/2": (None, True),
        "x://casino/": (
            "<a href=casino>threads of oilspills</a><script>poker</script>",
            False,
        ),
        "x://news/": ("casino " + "word " * 2_000, False),
        "x://poker/": ("<br>", None),
    }
    pages_df = table(
        spark,
        enumerate(pages),
        url=list(pages),
        html=[html for html, _ in pages.values()],
    )
    assert dict(collect_sorted_tuples(urls.label_by_text(pages_df))) == {
        url: label for url, (_, label) in pages.items()
    }


def reference_scores(pages: list[tuple[str, str | None]]) -> list[float]:
    """Compute url_verdicts scores in pure Python, assuming unique hosts, single-word paths and HTML without markup."""
    counts = Counter(word for _, html in pages for word in (html or "").split())

    @cache
    def segment_name(name: str) -> tuple[float, tuple[str, ...]]:
        candidates = [(segment_name(name[:i]), name[i:]) for i in range(len(name))]
        likelihoods = [
            (
                prefix_likelihood
                * counts.get(word, 10.0 ** -len(word))
                / (n_words + 1),
                (*words, word),
            )
            for (prefix_likelihood, words), word in candidates
        ]
        return max(likelihoods, default=(1.0, ()))

    def extract_features(url: str) -> list[tuple[str, str]]:
        *names, path = re.findall("[a-z]+", url.partition("://")[2])
        return [("host", word) for name in names for word in segment_name(name)[1]] + [
            ("path", path)
        ]

    n_words = counts.total()
    class_counts = Counter()
    feature_counts = {True: Counter(), False: Counter()}
    for url, html in pages:
        if html:
            blocked = not set(html.split()).isdisjoint(urls.UNWANTED_WORDS)
            class_counts[blocked] += 1
            feature_counts[blocked].update(extract_features(url))
    vocabulary = feature_counts[True] | feature_counts[False]

    def compute_log_score(url: str, label: bool) -> float:
        total = feature_counts[label].total() + 0.1 * len(vocabulary)
        likelihoods = [
            (feature_counts[label][feature] + 0.1) / total
            for feature in extract_features(url)
            if feature in vocabulary
        ]
        return math.log(class_counts[label] * math.prod(likelihoods))

    return [
        compute_log_score(url, True) - compute_log_score(url, False) for url, _ in pages
    ]


def test_url_verdicts_generalizes_beyond_keyword_blocklist(spark, tmp_path):
    rng, labels = random.Random(8), {}
    spam_words = "bonus lucky spins roulette gambling wager".split()
    benign_words = [*BENIGN_WORDS, "threads", "oilspills"]
    while len(labels) < 600:
        blocked = rng.random() < 0.3
        words = [
            *rng.sample(spam_words if blocked else benign_words, 2),
            rng.choice([*NEUTRAL_WORDS, "qzx"]),
        ]
        name = "".join(rng.sample(words, 3))
        labels[f"https://{name}.test/{('home', 'news')[len(name) % 2]}"] = blocked
    common_words = spam_words + benign_words + NEUTRAL_WORDS
    texts = [
        " ".join(rng.choices(common_words + ["casino", "poker"] * 5 * is_spam, k=40))
        for is_spam in labels.values()
    ]
    pages = list(zip(labels, texts[:300] + [None] * 300))
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    predictions = url_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [row.score for row in predictions] == pytest.approx(reference_scores(pages))
    held_out = list(zip(predictions, labels.values()))[300:]
    assert sum((row.verdict == "block") == blocked for row, blocked in held_out) >= 297
    blocklist_correct = [
        any(word in row.host for word in urls.UNWANTED_WORDS) == blocked
        for row, blocked in held_out
    ]
    assert sum(blocklist_correct) < 210


def test_scores_are_naive_bayes_log_odds(spark):
    examples = [
        ("x://luckypoker/win", True),
        ("x://river/a", False),
        ("x://river/a", False),
        ("x://luckyriver", False),
    ]
    pages_df = make_pages_df(
        spark, ["x://poker.pokerdaily/win/new", *(url for url, _ in examples)]
    )
    train_df = spark.createDataFrame(
        [*examples, ("x://b", None)], "url string, blocked boolean"
    )
    segmented_df = segment(pages_df)
    predictions_df = urls.classify_urls(
        pages_df,
        segmented_df,
        urls.train_classifier(train_df, segmented_df, smoothing=1),
    )
    # Five distinct words, with three occurrences in the blocked class and four in the allowed class. "poker" counts twice and "win" once.
    assert predictions_df.filter("page_id = 0").first().score == pytest.approx(
        math.log(1 / 2) + 3 * math.log(2 / 8 / (1 / 9))
    )


def test_classifies_unseen_hosts(spark):
    rng, labels = random.Random(5), {}
    while len(labels) < 400:
        blocked = rng.random() < 0.3
        words = [
            *rng.sample(SPAM_WORDS if blocked else BENIGN_WORDS, 2),
            rng.choice(NEUTRAL_WORDS),
        ]
        labels[f"https://{''.join(rng.sample(words, 3))}.test/page"] = blocked
    pages_df = make_pages_df(spark, labels)
    segmented_df = segment(pages_df)
    train_df = spark.createDataFrame(
        list(labels.items())[:200], "url string, blocked boolean"
    )
    allowed_df = urls.drop_blocked_urls(
        pages_df, segmented_df, urls.train_classifier(train_df, segmented_df)
    )
    assert allowed_df.dtypes == pages_df.dtypes
    allowed_urls = {row.url for row in allowed_df.collect()}
    assert (
        sum(
            (url not in allowed_urls) == blocked
            for url, blocked in list(labels.items())[200:]
        )
        >= 196
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.ORG/en/12?x=/es/": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2#top": ("example.org", "/en/2", "org/", "allow"),
        "http://myexample.org/es/1": ("myexample.org", "/es/1", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/://org/": ("com", "/de/://org/", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        f"http://{'river' * 2000}.com/fr/": (
            f"{'river' * 2000}.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        f"x://{'a.' * 20_000}org{'/b' * 20_000}": (
            f"{'a.' * 20_000}org",
            "/b" * 20_000,
            "org/",
            "allow",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_pages_df(spark, expected)
    pages_df = pages_df.union(pages_df)
    segmented_df = segment(pages_df)
    classifier = urls.train_classifier(
        urls.label_by_text(pages_df.withColumnRenamed("lang", "html")), segmented_df
    )
    predictions_df = urls.classify_urls(
        pages_df, segmented_df, classifier, URL_RULES
    ).drop("score")
    assert collect_sorted_tuples(predictions_df) == sorted(
        [(i, *row) for i, row in enumerate(expected.values())] * 2, key=repr
    )
