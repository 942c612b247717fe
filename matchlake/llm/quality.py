"""Filter out documents that are quality outliers for their language and source.

Typical values vary by group: German words are longer than Spanish ones, and programming forums contain many symbols.
The thresholds for each signal are therefore Tukey's fences around the quartiles of the document's own group, on a log
scale. Both the position and the width of a fence are derived from the group's values alone.

Quartiles are estimated with DDSketches (Masson, Rim and Lee, 2019): histograms with buckets of equal relative width.
Sketches merge by addition, so no group has to be collected and the fences do not depend on partitioning. Each group's
sketch is smoothed with its language's sketch, weighted as a few documents, and each language's with the corpus sketch.
The same rule thus shrinks small groups towards their language, while large groups are dominated by their own data.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm import arrays
from matchlake.llm.arrays import as_numpy, sums
from matchlake.llm.columns import row_struct, sanitize_text, materialize_step
from matchlake.operators.joins import skew_join
from matchlake.operators.rows import let, stack_projections


@dataclass(frozen=True)
class Signal:
    """A quality signal: the ratio of two counts, with add-one smoothing of the numerator.

    Most texts have no symbols or duplicate lines. Smoothing lets them still indicate how low those rates must be.
    """

    name: str
    count: str
    per: str
    two_sided: bool = False

    def value(self, deviations: float = 0.0) -> Column:
        """Return the ratio with the numerator shifted by ``deviations`` Poisson standard deviations."""
        smoothed_count = F.col(self.count) + 1
        return F.try_divide(
            smoothed_count + deviations * F.sqrt(smoothed_count), self.per
        )


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", two_sided=True),
    Signal("symbols", "n_symbols", "word_chars"),
    Signal("capitals", "n_capital_words", "n_words"),
    Signal("letterless_words", "n_letterless_words", "n_words"),
    Signal("duplicate_lines", "n_dup_lines", "n_lines"),
    Signal("repeated_words", "n_repeat_words", "n_words"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Thresholds and settings for document quality filtering.

    Regardless of group, a text fails if it has fewer than ``least_words`` words or more than ``most_repeated_percent``
    of them are in repeated windows. Fences are computed from the remaining texts. On each side of the median, a
    signal's *spread* is the squared quartile-to-median ratio or, if the two are equal, the ratio of the outer decile to
    the median. The fence is ``quartile * spread ** spreads``. A text breaches it only when outside by more than
    ``deviations`` standard deviations of its own count, because short texts have more sampling noise.

    The prior sketch is weighted as ``borrowed`` documents. Quantiles are accurate to within ``relative_error``.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    signals: Sequence[Signal] = SIGNALS
    spreads: float = 3.0
    deviations: float = 2.0
    borrowed: float = 50.0
    relative_error: float = 0.001

    @property
    def base_failed(self) -> Column:
        is_repetitive = 100 * F.col(
            "n_repeat_words"
        ) > self.most_repeated_percent * F.col("n_words")
        return (F.col("n_words") < self.least_words) | is_repetitive


COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
    "n_letterless_words",
)
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_REPEAT_WINDOW = 3


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count the non-blank lines in each text and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    has_word = as_numpy(pc.binary_length(pc.ascii_trim_whitespace(lines.flatten()))) > 0
    text_ids = arrays.parent_indices(as_numpy(lines.offsets))[has_word]
    order, is_first = arrays.group_equal_rows(
        [text_ids, as_numpy(lines.flatten().dictionary_encode().indices)[has_word]]
    )
    return {
        "n_lines": np.bincount(text_ids, minlength=len(texts)),
        "n_dup_lines": np.bincount(text_ids[order[~is_first]], minlength=len(texts)),
    }


def _in_repeated_windows(word_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text."""
    starts = arrays.concat_ranges(
        bounds[:-1], arrays.window_counts(bounds, _REPEAT_WINDOW)
    )
    window_keys = [
        arrays.parent_indices(bounds)[starts],
        *(word_ids[starts + i] for i in range(_REPEAT_WINDOW)),
    ]
    order, is_first = arrays.group_equal_rows(window_keys)
    repeated_starts = starts[order[~(is_first & np.roll(is_first, -1))]]
    return arrays.interval_mask(
        len(word_ids), repeated_starts, repeated_starts + _REPEAT_WINDOW
    )


def _count(texts: pa.Array) -> pa.StructArray:
    words, bounds = arrays.split_words(texts)
    encoded = words.dictionary_encode()
    vocab = encoded.dictionary
    word_ids = as_numpy(encoded.indices)
    vocab_bytes, vocab_bounds = arrays.flatten_bytes(vocab)
    word_stats = {
        "word_chars": as_numpy(pc.utf8_length(vocab)),
        "n_symbols": sums(_IS_SYMBOL[vocab_bytes], vocab_bounds),
        "n_capital_words": as_numpy(pc.utf8_is_upper(vocab)),
        "n_letterless_words": ~as_numpy(pc.match_substring_regex(vocab, r"\pL")),
    }
    counts = {
        "n_words": np.diff(bounds),
        "n_repeat_words": sums(_in_repeated_windows(word_ids, bounds), bounds),
        **{name: sums(values[word_ids], bounds) for name, values in word_stats.items()},
        **_line_counts(texts),
    }
    return pa.StructArray.from_arrays([counts[name] for name in COUNTS], COUNTS)


def _compute_text_stats(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    """Return ``passthrough_col``, the counts, and non-null ``group`` and ``language`` keys for each text."""

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def compute_counts(texts: pa.Array) -> pa.Array:
        chunks = arrays.text_chunks(
            [pa.record_batch({"text": texts})], arrays.CHUNK_BYTES // 4
        )
        return pa.concat_arrays([_count(chunk["text"]) for chunk in chunks])

    lang, source = (F.col(name).cast("string") for name in ("lang", "source"))
    keys = F.to_json(F.array(lang, source)).alias("group"), F.to_json(
        F.array(lang)
    ).alias("language")
    # Spark would inline a deterministic UDF into every filter on its result and run each copy in an extra worker.
    counts = compute_counts.asNondeterministic()(sanitize_text())
    stats_df = documents.select(passthrough_col, *keys, counts.alias("counts"))
    return stats_df.select("*", "counts.*").drop("counts")


def _bucket_counts(stats_df: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Return ``group, language, signal, bucket, count``, identifying each bucket by its representative value."""
    gamma = (1 + policy.relative_error) / (1 - policy.relative_error)
    bucket = 2 * F.pow(gamma, F.ceil(F.log("value") / math.log(gamma))) / (gamma + 1)
    values = stack_projections(
        *(
            {"signal": F.lit(signal.name), "value": signal.value()}
            for signal in policy.signals
        )
    )
    signals_df = (
        stats_df.filter(~policy.base_failed)
        .select("group", "language", values)
        .dropna(subset="value")
    )
    return materialize_step(
        signals_df.groupBy(
            "group", "language", "signal", bucket.alias("bucket")
        ).count()
    )


def _sketches(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Return the ``size`` and sorted ``sketch`` per signal and keys. The value range bounds the number of buckets."""
    merged_df = counts_df.groupBy("signal", *keys, "bucket").agg(
        F.sum("count").cast("double").alias("n")
    )
    sketch = F.sort_array(F.collect_list(F.struct("bucket", "n")))
    return merged_df.groupBy("signal", *keys).agg(
        F.sum("n").alias("size"), sketch.alias("sketch")
    )


def _smooth_sketches(
    sketches: DataFrame, priors: DataFrame, weight: float
) -> DataFrame:
    """Merge each sketch with its prior: the parent group's sketch, scaled to ``weight``."""
    join_keys = priors.drop("size", "sketch").columns
    scaled_prior = F.transform(
        "sketch",
        lambda bucket: bucket.withField("n", bucket["n"] * weight / F.col("size")),
    )
    joined_df = skew_join(
        sketches, priors.select(*join_keys, scaled_prior.alias("lent")), join_keys
    )
    smoothed_cols = {
        "size": F.col("size") + weight,
        "sketch": F.sort_array(F.concat("sketch", "lent")),
    }
    return joined_df.withColumns(smoothed_cols).drop("lent")


def _quantile(probability: float) -> Column:
    def accumulate(acc: Column, bucket: Column) -> Column:
        rank_reached = acc["n"] >= probability * F.col("size")
        return F.when(rank_reached, acc).otherwise(
            bucket.withField("n", acc["n"] + bucket["n"])
        )

    return F.aggregate(
        "sketch",
        F.struct(F.lit(0.0).alias("bucket"), F.lit(0.0).alias("n")),
        accumulate,
    )["bucket"]


def _fence(quartile: float, decile: float, spreads: float) -> Column:
    """Compute the fence on one side of the ``median``. A long tail on the other side does not widen it."""

    def fence_from_quartile(value: Column) -> Column:
        spread = F.when(value == median, _quantile(decile) / median).otherwise(
            F.pow(value / median, 2)
        )
        return value * F.pow(spread, spreads)

    median = F.col("median")
    return let(_quantile(quartile), fence_from_quartile)


def _compute_fences(stats_df: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Return ``group, fences`` (``low, high`` by signal) for each group with a text that passes the base checks."""
    counts_df = _bucket_counts(stats_df, policy)
    sketches = _sketches(counts_df)
    for keys in ["language"], ["language", "group"]:
        sketches = _smooth_sketches(
            _sketches(counts_df, *keys), sketches, policy.borrowed
        )
    fence = F.struct(
        _fence(0.25, 0.1, policy.spreads).alias("low"),
        _fence(0.75, 0.9, policy.spreads).alias("high"),
    )
    fences = F.map_from_entries(F.collect_list(F.struct("signal", fence)))
    return materialize_step(
        sketches.withColumn("median", _quantile(0.5))
        .groupBy("group")
        .agg(fences.alias("fences"))
    )


def quality_fences(
    documents: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the thresholds used by ``evaluate_quality`` as ``lang, source, signal, low, high``.

    Only two-sided signals use ``low``.
    """
    group_keys = F.from_json("group", "array<string>")
    fences = _compute_fences(
        _compute_text_stats(documents, F.col("doc_id")), policy
    ).select(group_keys[0], group_keys[1], F.explode("fences"))
    return fences.toDF("lang", "source", "signal", "fence").select(
        "lang", "source", "signal", "fence.*"
    )


def _apply_quality_policy(stats_df: DataFrame, policy: QualityPolicy) -> DataFrame:
    def flag_breach(signal: Signal) -> Column:
        # Fences are only accurate to the sketch's relative error, so compare with that tolerance.
        fence = F.col("fences")[signal.name]
        error = policy.relative_error
        is_above = signal.value(-policy.deviations) * (1 - error) > fence["high"] * (
            1 + error
        )
        is_below = signal.value(policy.deviations) * (1 + error) < fence["low"] * (
            1 - error
        )
        return F.when(
            is_above | is_below if signal.two_sided else is_above, signal.name
        )

    joined_df = skew_join(stats_df, _compute_fences(stats_df, policy), "group", "left")
    breaches = F.array_compact(F.array(*map(flag_breach, policy.signals)))
    flagged_df = joined_df.withColumns(
        {"base_failed": policy.base_failed, "breaches": breaches}
    )
    return flagged_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("breaches") == 0)
    )


def evaluate_quality(
    documents: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return ``doc_id``, the ``COUNTS``, ``base_failed, kept`` and ``breaches`` (out-of-bounds signals) for each row.

    Requires ``lang`` and ``source``; null is treated as a regular value in both. A null or empty text has zero counts
    and fails the length check. Duplicate rows each contribute to the fences, and fences are inclusive.
    """
    stats_df = materialize_step(
        _compute_text_stats(documents, F.col("doc_id").cast("long").alias("doc_id"))
    )
    return _apply_quality_policy(stats_df, policy).select(
        "doc_id", *COUNTS, "base_failed", "kept", "breaches"
    )


def drop_low_quality(
    documents: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns.

    Text statistics are computed twice, once for the fences and once for filtering. This is cheaper than a shuffle join
    of texts to their statistics: no text is shuffled unless there are too many groups for Spark to broadcast.
    """
    return (
        _apply_quality_policy(_compute_text_stats(documents, row_struct()), policy)
        .filter("kept")
        .select("row.*")
    )
