"""Filter the pages of a corpus by URL alone.

Hand-written rules take precedence. Other URLs are scored by multinomial naive Bayes over host and path words.
Host names concatenate words, so they are first segmented into the most likely words under a unigram model. Word counts
and classifier weights are joined as tables, never collected to the driver, and each distinct name is processed once.

The classifier can be trained on any table of labelled URLs. If none is available, labels can be derived from the
content of fetched pages, independently of their host names. The model then learns which names are associated with each
label and generalizes to URLs that have not been fetched.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.columns import row_struct, sanitize_text, materialize_step
from matchlake.operators.joins import skew_join
from matchlake.operators.rows import let, total
from matchlake.sources.scratch import materialize_measured

# Keywords whose frequent use indicates an adult, gambling, drug or spam site.
UNWANTED_WORDS = (
    "adult",
    "escort",
    "porn",
    "xxx",
    "bets",
    "betting",
    "casino",
    "jackpot",
    "poker",
    "slots",
    "pills",
    "viagra",
    "ads",
    "payday",
    "spam",
    "warez",
)

UNWANTED_SHARE = 0.001

# Words are joined on a prefix of up to this length to avoid enumerating a name's longer substrings.
_STEM_LETTERS = 12
_DECIMAL_TYPE = "decimal(18, 12)"
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)


@dataclass(frozen=True)
class Rule:
    """A verdict for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Lexicon:
    """A word frequency table (``word, n``) and its total word count."""

    counts: DataFrame
    n_words: int


@dataclass(frozen=True)
class Classifier:
    """A naive Bayes model: the prior log odds of blocking and a ``field, word, weight`` table of log-likelihood ratios."""

    prior: float
    weights: DataFrame


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_letter_runs(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _hash_text(text: Column | str) -> Column:
    """Hash a text into a fixed-size key to avoid copying a potentially long string for each of its words."""
    return F.unhex(F.sha2(text, 256))


def host_and_path() -> list[Column]:
    """Extract ``host`` and ``path`` from the ``url`` column. Both are empty if the URL is null or has no ``://``."""
    host, path = (
        F.regexp_extract(sanitize_text("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return [_ascii_lower(host).alias("host"), path.alias("path")]


def extract_visible_text(html_col: str = "html") -> Column:
    """Strip HTML markup to approximate a page's visible text, which is sufficient for counting words."""
    return F.regexp_replace(sanitize_text(html_col), _MARKUP_PATTERN, " ")


def count_words(texts: DataFrame) -> Lexicon:
    """Build a lexicon by counting the lowercased runs of letters in the ``text`` column."""
    words = texts.select(F.explode(_extract_letter_runs(sanitize_text())).alias("word"))
    counts, totals = materialize_measured(
        words.groupBy("word").agg(F.count("*").alias("n")), n_words=total("n")
    )
    return Lexicon(counts, totals["n_words"])


def viterbi_segment(name: str, counts: dict[str, int], n_words: int) -> list[str]:
    """Segment a name with the Viterbi algorithm, given the counts of the words in it. Ties favour the longer last word.

    An unknown word has the probability of a word seen once, divided by ten for each letter (Norvig, "Natural language
    corpus data", 2009). Its best start is therefore independent of its end, and is tracked as a running minimum.
    """
    base_cost = math.log10(n_words + 1)
    candidates_by_end = defaultdict(list)
    for word, count in counts.items():
        start = name.find(word)
        while start >= 0:
            candidates_by_end[start + len(word)].append(
                (start, base_cost - math.log10(count))
            )
            start = name.find(word, start + 1)
    best, best_unknown = [(0.0, 0)], (base_cost, 0)
    for end in range(1, len(name) + 1):
        best_unknown = (best_unknown[0] + 1, best_unknown[1])
        best.append(
            min(
                [
                    best_unknown,
                    *(
                        (best[start][0] + cost, start)
                        for start, cost in candidates_by_end[end]
                    ),
                ]
            )
        )
        best_unknown = min(best_unknown, (best[end][0] + base_cost, end))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _find_lexicon_words(names: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``name_id, known``, where ``known`` holds ``word, n`` for each lexicon word of any length in the name."""
    substrings = F.regexp_extract_all(
        "name", F.lit(rf"(?=(.{{1,{_STEM_LETTERS}}}))."), 1
    )
    substrings = names.select(
        "name_id", F.explode(F.array_distinct(substrings)).alias("tail")
    )
    with_sizes = substrings.withColumn(
        "size", F.explode(F.sequence(F.lit(1), F.length("tail")))
    )
    prefixes = with_sizes.select("name_id", F.left("tail", "size").alias("stem"))
    words_by_prefix = lexicon.counts.withColumn(
        "stem", F.left("word", F.lit(_STEM_LETTERS))
    )
    is_whole_word = F.col("stem") == F.col("word")
    short_matches = skew_join(prefixes, words_by_prefix.filter(is_whole_word), "stem")
    long_matches = skew_join(
        prefixes.filter(F.length("stem") == _STEM_LETTERS),
        words_by_prefix.filter(~is_whole_word),
        "stem",
    )
    long_matches = (
        skew_join(long_matches, names, "name_id")
        .filter(F.contains("name", "word"))
        .drop("name")
    )
    return (
        short_matches.unionByName(long_matches)
        .groupBy("name_id")
        .agg(F.collect_set(F.struct("word", "n")).alias("known"))
    )


def segment_hosts(hosts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``host, words`` for each distinct ``host`` that contains a letter.

    Each run of letters is joined to only the lexicon words it contains.
    """
    hosts = materialize_step(
        hosts.select("host").distinct().withColumn("host_id", _hash_text("host"))
    )
    letter_runs = hosts.select(
        "host_id", F.posexplode(_extract_letter_runs("host")).alias("place", "name")
    )
    names = letter_runs.select("name", _hash_text("name").alias("name_id")).distinct()
    lexicon_matches = _find_lexicon_words(names, lexicon)
    n_words = lexicon.n_words

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [
                viterbi_segment(
                    row["name"],
                    {entry["word"]: entry["n"] for entry in row["known"] or ()},
                    n_words,
                )
                for row in batch.to_pylist()
            ]
            yield pa.record_batch(
                {"name": batch["name"], "words": pa.array(words, pa.list_(pa.string()))}
            )

    segmented_names = names.join(lexicon_matches, "name_id", "left").mapInArrow(
        segment_batches, "name string, words array<string>"
    )
    ordered_words = F.flatten(
        F.sort_array(F.collect_list(F.struct("place", "words")))["words"]
    )
    host_words = (
        skew_join(letter_runs, segmented_names, "name")
        .groupBy("host_id")
        .agg(ordered_words.alias("words"))
    )
    return materialize_step(hosts.join(host_words, "host_id").select("host", "words"))


def label_by_text(
    pages: DataFrame,
    unwanted_words: Sequence[str] = UNWANTED_WORDS,
    threshold: float = UNWANTED_SHARE,
) -> DataFrame:
    """Return ``url, blocked`` for each ``url, html`` row, based on the visible text of all pages on its host.

    A host is blocked if the mean fraction of ``unwanted_words`` per page is at least ``threshold``. The label is null
    if none of its pages contain words, for example because they were never fetched.
    """

    def compute_unwanted_ratio(words: Column) -> Column:
        return F.try_divide(
            F.size(F.filter(words, lambda word: word.isin(list(unwanted_words)))),
            F.size(words),
        )

    page_ratios = pages.select(
        *host_and_path(),
        let(_extract_letter_runs(extract_visible_text()), compute_unwanted_ratio).alias(
            "share"
        ),
    )
    # Average as decimals so that the result does not depend on summation order.
    host_labels = materialize_step(
        page_ratios.groupBy("host").agg(
            (F.avg(F.col("share").cast(_DECIMAL_TYPE)) >= threshold).alias("blocked")
        )
    )
    return skew_join(pages.select("url", *host_and_path()), host_labels, "host").select(
        "url", "blocked"
    )


def train_classifier(
    examples: DataFrame, segmented_hosts: DataFrame, smoothing: float = 0.1
) -> Classifier:
    """Fit naive Bayes on the ``url, blocked`` rows with a non-null label, given their segmented hosts.

    Hosts and their path words are deduplicated per host and label, so a large site weighs no more than a small one.
    ``smoothing`` is added to every count; add-one smoothing would overwhelm the minority class's few words and favour
    the majority class. If either class is missing, the prior and weights are zero and the classifier blocks nothing.
    """
    examples = examples.filter(F.isnotnull("blocked")).select(
        *host_and_path(), "blocked"
    )
    host_labels, class_counts = materialize_measured(
        examples.select("host", "blocked").distinct(),
        bad=F.count_if("blocked"),
        good=F.count_if(~F.col("blocked")),
    )
    host_words = host_labels.join(segmented_hosts, "host").select(
        F.lit("host").alias("field"), F.explode("words"), "blocked"
    )
    path_words = examples.withColumn("host", _hash_text("host"))
    path_words = path_words.select(
        "host", F.explode(_extract_letter_runs("path")), "blocked"
    ).distinct()
    occurrences = host_words.union(path_words.withColumn("host", F.lit("path"))).toDF(
        "field", "word", "blocked"
    )
    counts = occurrences.groupBy("field", "word").agg(
        F.count_if("blocked").alias("bad"), F.count_if(~F.col("blocked")).alias("good")
    )
    counts, totals = materialize_measured(
        counts, bad=total("bad"), good=total("good"), distinct=F.count("*")
    )

    def log_likelihood(label: str) -> Column:
        return F.log(
            (F.col(label) + smoothing)
            / (totals[label] + smoothing * totals["distinct"])
        )

    weights = counts.select(
        "field",
        "word",
        (log_likelihood("bad") - log_likelihood("good")).alias("weight"),
    )
    if not class_counts["bad"] or not class_counts["good"]:
        return Classifier(0.0, weights.withColumn("weight", F.lit(0.0)))
    return Classifier(math.log(class_counts["bad"] / class_counts["good"]), weights)


def _evidence(
    words_df: DataFrame, key: str, field: str, classifier: Classifier
) -> DataFrame:
    """Sum the weights of ``words`` per key, using decimals so that the result does not depend on summation order."""
    weights = classifier.weights.filter(F.col("field") == field)
    weighted_words = skew_join(
        words_df.select(key, F.explode("words").alias("word")), weights, "word"
    )
    return weighted_words.groupBy(key).agg(
        F.sum(F.col("weight").cast(_DECIMAL_TYPE)).alias(f"{field}_evidence")
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return ``rule, verdict`` for the longest matching rule. Ties go to the longer host, then to the earlier rule."""
    host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: (-len(rule.name), -len(rule.host)))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _add_verdicts(
    urls: DataFrame,
    segmented_hosts: DataFrame,
    classifier: Classifier,
    rules: Sequence[Rule],
) -> DataFrame:
    host_id = _hash_text("host")
    path_words = _extract_letter_runs("path")
    path_id = _hash_text(F.array_join(path_words, "/"))
    paths = urls.select(path_id.alias("path_id"), path_words.alias("words")).distinct()
    scored = urls.withColumns({"host_id": host_id, "path_id": path_id})
    for field, words_df in ("host", segmented_hosts.withColumn("host_id", host_id)), (
        "path",
        paths,
    ):
        scored = skew_join(
            scored,
            _evidence(words_df, f"{field}_id", field, classifier),
            f"{field}_id",
            "left",
        )
    score = classifier.prior + (
        F.zeroifnull("host_evidence") + F.zeroifnull("path_evidence")
    ).cast("double")
    with_rules = scored.withColumns(
        {"score": score, "fitting": _match_longest_rule(rules)}
    )
    verdict = F.coalesce(
        "fitting.verdict", F.when(F.col("score") > 0, "block").otherwise("allow")
    )
    return with_rules.withColumns({"rule": F.col("fitting.rule"), "verdict": verdict})


def classify_urls(
    pages: DataFrame,
    segmented_hosts: DataFrame,
    classifier: Classifier,
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, score`` for each ``page_id, url`` row, given the segmented hosts.

    ``score`` is the classifier's log odds of blocking. If no rule matches, a page is blocked when its score is above 0.
    Words not seen in training are ignored, so a null or malformed URL is classified by the prior alone.
    """
    classified = _add_verdicts(
        pages.select("page_id", *host_and_path()), segmented_hosts, classifier, rules
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def drop_blocked_urls(
    pages: DataFrame,
    segmented_hosts: DataFrame,
    classifier: Classifier,
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, keeping all columns."""
    classified = _add_verdicts(
        pages.select(row_struct(), *host_and_path()), segmented_hosts, classifier, rules
    )
    return classified.filter(F.col("verdict") == "allow").select("row.*")
