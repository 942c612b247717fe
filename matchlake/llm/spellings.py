"""Group rare spelling variants in a corpus under frequent words at edit distance 1.

Neighbours are found by scanning sorted lists, with blocking so that no task needs the whole vocabulary. If two
neighbours first differ within a span of positions, they share the prefix (``head``) before that span and the suffix
(``tail``) after it. Words with the same prefix and suffix therefore form a block, and only their ``middle`` substrings
are scanned. The two initial spans are the halves of a word, and the span of any block too large for one task is halved
again. Each pair of neighbours is matched in exactly one block, where it is counted without being emitted.
"""

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.arrays import as_numpy, changes
from matchlake.llm.columns import (
    select_texts,
    row_struct,
    sanitize_text,
    materialize_step,
)
from matchlake.llm.sorted_scan import SortedLists
from matchlake.operators.joins import skew_join, semi_join, anti_join
from matchlake.operators.rows import stack_projections, union_all

# Regex character class for Latin-1 letters.
LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_WORD_LENGTH = 7
MIN_WORD_COUNT = 2
DOMINANCE_RATIO = 10
WORDS_PER_TASK = 100_000

# ``width`` is the length of a block's span. The block's longer words have a ``middle`` of ``width + 1`` letters.
_BLOCKING_KEYS = ["head", "tail", "width"]
_NEIGHBOUR_STATS_SCHEMA = "word string, n_near long, best string, best_n long"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _runs(letter_class: str, least_letters: int) -> str:
    return f"{letter_class}{{{least_letters},}}+"


def _ascii_lower(col_name: str) -> Column:
    return F.translate(col_name, string.ascii_uppercase, string.ascii_lowercase)


def extract_word_occurrences(
    documents: DataFrame,
    letter_class: str = LETTERS,
    least_letters: int = MIN_WORD_LENGTH,
) -> DataFrame:
    """Return ``doc_id, word`` for each maximal run of at least ``least_letters`` letters, with A-Z lowercased."""
    word_col = F.explode(
        F.regexp_extract_all("text", F.lit(_runs(letter_class, least_letters)), 0)
    )
    return (
        select_texts(documents)
        .select("doc_id", word_col.alias("word"))
        .withColumn("word", _ascii_lower("word"))
    )


def _split_blocks(entries: DataFrame) -> DataFrame:
    """Assign each entry to two sub-blocks, one for each half of its block's span."""
    head = F.col("head")
    middle = F.col("middle")
    tail = F.col("tail")
    left_width = F.shiftright("width", 1)
    right_width = F.col("width") - left_width
    left = (
        head,
        F.left(middle, F.length(middle) - right_width),
        F.concat(F.right(middle, right_width), tail),
        left_width,
    )
    right = (
        F.concat(head, F.left(middle, left_width)),
        F.substr(middle, left_width + 1),
        tail,
        right_width,
    )
    halves = (
        dict(zip(("head", "middle", "tail", "width"), half, strict=True))
        for half in (left, right)
    )
    return entries.select("n", stack_projections(*halves)).filter(F.col("width") > 0)


def _assign_blocks(vocabulary: DataFrame, max_block_size: int) -> DataFrame:
    """Assign each word to blocks, once with words of the same length and once with words one letter shorter.

    A block only exceeds ``max_block_size`` entries if its ``middle`` values have one or two letters, in which case the
    alphabet bounds its size.
    """
    length, empty = F.length("word"), F.lit("")
    unsplit = vocabulary.select(
        "n", empty, "word", empty, F.explode(F.array(length, length - 1))
    )
    entries = _split_blocks(unsplit.toDF("n", "head", "middle", "tail", "width"))
    final_blocks = []
    while True:
        keyed_entries = entries.withColumn(
            "list", F.when(F.col("width") > 1, F.xxhash64(*_BLOCKING_KEYS))
        )
        block_sizes = keyed_entries.filter(F.isnotnull("list")).groupBy("list").count()
        oversized = materialize_step(
            block_sizes.filter(F.col("count") > max_block_size)
        )
        if oversized.isEmpty():
            return union_all([*final_blocks, entries])
        final_blocks.append(anti_join(keyed_entries, oversized, "list").drop("list"))
        entries = materialize_step(
            _split_blocks(semi_join(keyed_entries, oversized, "list"))
        )


def _compute_neighbour_stats(entries: pa.Table) -> pa.Table:
    """Return the neighbour count and most frequent neighbour of each word that has neighbours in its block."""
    entries = (
        entries.sort_by([(name, "ascending") for name in (*_BLOCKING_KEYS, "middle")])
        .combine_chunks()
        .to_batches()[0]
    )
    words = pc.binary_join_element_wise(
        entries["head"], entries["middle"], entries["tail"], ""
    )
    block_starts = changes(
        *(
            as_numpy(entries[name].dictionary_encode().indices)
            for name in _BLOCKING_KEYS
        )
    )
    blocks = SortedLists(entries["middle"], block_starts)
    is_longer = blocks.lengths > as_numpy(entries["width"])
    has_empty_tail = as_numpy(pc.equal(entries["tail"], ""))

    sort_keys = [("n", "descending"), ("word", "ascending")]
    ranked_idx = as_numpy(
        pc.sort_indices(pa.table({"n": entries["n"], "word": words}), sort_keys)
    )
    rank = np.argsort(ranked_idx)
    neighbour_counts = np.zeros(len(words), np.int64)
    best_rank = np.full(len(words), len(words))
    for query_idx, match_idx, is_append in blocks.scan(np.flatnonzero(~is_longer)):
        # If one middle is a prefix of the other, the words first differ in a later span, unless the tail is empty.
        in_span = ~is_append | has_empty_tail[match_idx]
        # Equal-length words match in both directions. Longer words are never queries, so add their reverse pairs.
        needs_reverse = in_span & is_longer[match_idx]
        word_idx = np.append(query_idx[in_span], match_idx[needs_reverse])
        neighbour_idx = np.append(match_idx[in_span], query_idx[needs_reverse])
        np.add.at(neighbour_counts, word_idx, 1)
        np.minimum.at(best_rank, word_idx, rank[neighbour_idx])

    found_idx = np.flatnonzero(neighbour_counts)
    best_idx = ranked_idx[best_rank[found_idx]]
    columns = [
        words.take(found_idx),
        neighbour_counts[found_idx],
        words.take(best_idx),
        entries["n"].take(best_idx),
    ]
    return pa.table(columns, names=["word", "n_near", "best", "best_n"])


def find_similar_words(
    vocabulary: DataFrame, task_words: int = WORDS_PER_TASK
) -> DataFrame:
    """Return ``word, n, n_near, best, best_n`` for a table of distinct, non-empty words and their counts ``n``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. ``best`` is the most
    frequent of a word's ``n_near`` neighbours, with ties broken by code-point order, or null if it has none. The
    vocabulary is read several times.
    """
    n_tasks = 4 * vocabulary.count() // task_words + 1
    entries = _assign_blocks(vocabulary, task_words).withColumn(
        "task", F.pmod(F.xxhash64(*_BLOCKING_KEYS), F.lit(n_tasks))
    )
    neighbour_stats = entries.groupBy("task").applyInArrow(
        _compute_neighbour_stats, _NEIGHBOUR_STATS_SCHEMA
    )
    return (
        union_all(
            [vocabulary.select("word", "n", F.lit(0).alias("n_near")), neighbour_stats]
        )
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.sum("n_near").alias("n_near"),
            F.min_by(
                "best", F.when(F.isnotnull("best"), F.struct(-F.col("best_n"), "best"))
            ).alias("best"),
            F.max("best_n").alias("best_n"),
        )
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return ``form, root`` for each form that maps to another form, following the chains by pointer doubling."""
    links = (
        forms.filter(F.isnotnull("form")).select("word", "form").toDF("form", "root")
    )
    links = materialize_step(semi_join(links, forms, "form"))
    while True:
        next_hops = skew_join(links, links.toDF("root", "beyond"), "root", "left")
        if next_hops.filter(F.isnotnull("beyond")).isEmpty():
            return links
        links = materialize_step(
            next_hops.select("form", F.coalesce("beyond", "root").alias("root"))
        )


def group_spellings(
    occurrences: DataFrame,
    least_letters: int = MIN_WORD_LENGTH,
    min_count: int = MIN_WORD_COUNT,
    dominance: int = DOMINANCE_RATIO,
    task_words: int = WORDS_PER_TASK,
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` from a table with one row per occurrence of a ``word``.

    Only words with at least ``least_letters`` code points and ``min_count`` occurrences are included. Null and empty
    words are dropped, and duplicate rows are all counted. A word's ``form`` is its best neighbour from
    ``find_similar_words`` if that is at least ``dominance`` times as frequent, and null otherwise. Its ``root`` is the
    end of its chain of forms, which may be the word itself.
    """
    if dominance <= 1:
        raise ValueError("a form must be more common than its word")
    words = occurrences.select(sanitize_text("word").alias("word")).filter(
        F.length("word") >= max(least_letters, 1)
    )
    vocabulary = materialize_step(
        words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    is_variant = F.col("best_n") >= dominance * F.col("n")
    forms = materialize_step(
        find_similar_words(vocabulary, task_words)
        .withColumns(
            {
                "form": F.when(is_variant, F.col("best")),
                "form_n": F.when(is_variant, F.col("best_n")),
            }
        )
        .drop("best", "best_n")
    )
    variants = skew_join(
        forms.filter(F.isnotnull("form")), _resolve_roots(forms), "form", "left"
    )
    return union_all([variants, forms.filter(F.isnull("form"))]).select(
        "word",
        "form",
        F.coalesce("root", "form", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _replace_spellings(text: str, word_regex: re.Pattern, roots: dict[str, str]) -> str:
    def replace(match: re.Match) -> str:
        word = match[0]
        if (root := roots.get(word.translate(_LOWER_CASE))) is None:
            return word
        n_upper = len(root) if word.isupper() else int(word[0].isupper())
        return root[:n_upper].upper() + root[n_upper:]

    return word_regex.sub(replace, text)


def unify_spellings(
    documents: DataFrame,
    groups: DataFrame,
    letter_class: str = LETTERS,
    least_letters: int = MIN_WORD_LENGTH,
) -> DataFrame:
    """Replace each spelling variant with its ``root`` from ``groups``, keeping all rows and columns.

    The root is uppercased or capitalized to match the word it replaces. Null texts and texts without variants are
    unchanged. Each text is joined to only its own variants, so no task needs all the groups. The documents are read
    twice and shuffled at most once. ``letter_class`` must match the same characters in Java and Python regexes.
    """
    word_regex = re.compile(_runs(letter_class, least_letters))

    @F.arrow_udf("string")
    def replace_variants(texts: pa.Array, variants: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), variants.to_pylist(), strict=True)
        return pa.array(
            [
                text and _replace_spellings(text, word_regex, dict(roots))
                for text, roots in pairs
            ],
            pa.string(),
        )

    digest = F.unhex(F.sha2(sanitize_text(), 256)).alias("digest")
    distinct_words = F.array_distinct(
        F.regexp_extract_all(sanitize_text(), F.lit(word_regex.pattern), 0)
    ).alias("word")
    words = (
        documents.select(digest, distinct_words)
        .withColumn("word", F.explode("word"))
        .withColumn("word", _ascii_lower("word"))
    )
    variants = skew_join(
        words, groups.filter("word != root").select("word", "root"), "word"
    ).distinct()
    variants_by_text = materialize_step(
        variants.groupBy("digest").agg(
            F.collect_list(F.array("word", "root")).alias("variants")
        )
    )

    joined = skew_join(
        documents.select(row_struct(), digest), variants_by_text, "digest", "left"
    )
    normalized_text = replace_variants(
        F.when(F.isnotnull("variants"), sanitize_text("row.text")), "variants"
    )
    return joined.select(
        F.col("row")
        .withField("text", F.coalesce(normalized_text, "row.text"))
        .alias("row")
    ).select("row.*")
