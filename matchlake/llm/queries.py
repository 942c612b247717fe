"""Run the text operators with standard settings on a directory's ``documents``, ``pages`` or ``conversations`` table.

Results contain digests instead of texts and IDs, so they are small enough to store and compare across runs.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import bpe, urls
from matchlake.llm.columns import select_texts, materialize_step
from matchlake.llm.conversations import Trie, build_trie, with_end_digests
from matchlake.llm.exact_copies import find_exact_copies
from matchlake.llm.language_model import score_texts, train_language_model
from matchlake.llm.near_copies import find_near_copies
from matchlake.llm.packing import pack_texts
from matchlake.llm.quality import evaluate_quality
from matchlake.llm.repeated_bytes import remove_repeated_bytes
from matchlake.llm.repeated_words import remove_repeated_words
from matchlake.llm.secret_scan import SHAPES, scan_secrets
from matchlake.llm.sharding import assign_shards, choose_shard, build_uniform_tree
from matchlake.llm.spellings import group_spellings, extract_word_occurrences
from matchlake.llm.tokens import token_count, resolve_tokenizer_path
from matchlake.sources.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
N_SHARDS = 16
URL_RULES = (
    urls.Rule("allow", "org"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``conversations`` table, which has one row per turn, from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per known pattern, a digest of those spans, and all detected spans.

    A known pattern's span covers the whole match, so the span of an assignment starts at the variable name.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    known_kinds = [pattern.kind for pattern in SHAPES]
    patterns = [replace(pattern, whole_match=True) for pattern in SHAPES]
    return scan_secrets(read_documents(spark, data_dir), shapes=patterns).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(_format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into training sequences and return each segment with its token ``ids`` and their checksum."""
    segments = pack_texts(
        documents,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return pack_documents(read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def repeated_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, count the words removed as 13-grams seen in an earlier document, and hash the remaining text."""
    deduplicated_df = remove_repeated_words(read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


REPEATED_WORD_REPORT_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words
    FROM documents
), words AS MATERIALIZED (
    SELECT line, doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT *, coalesce(doc_id, 9223372036854775807) AS age,
        CASE WHEN count(*) OVER ahead = 13 THEN array_to_string(list(word) OVER ahead, ' ') END AS phrase
    FROM words WINDOW ahead AS (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, phrase IS NOT NULL AND age > min(age) OVER (PARTITION BY phrase) AS repeated FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY line ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT texts.doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (line) GROUP BY line, texts.doc_id
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it is kept, and the signals on which it is an outlier in its group."""
    return evaluate_quality(read_documents(spark, data_dir)).withColumn(
        "breaches", F.array_join("breaches", ",")
    )


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, count the bytes removed as 50-byte windows seen in an earlier document, and hash the remainder."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a trigram model on the corpus, holding out one document in seven, and score every document."""
    documents = read_documents(spark, data_dir)
    model_path = model_dir or new_scratch_path(spark, "language-model")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7).eqNullSafe(
        2
    )
    train_language_model(documents.filter(~held_out), model_path)
    scores = score_texts(documents, model_path)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its token IDs and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return bpe.encode_and_decode(
        read_documents(spark, data_dir), tokenizer_path
    ).select(
        "doc_id",
        token_count().alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    duplicate_groups = find_exact_copies(read_documents(spark, data_dir))
    return duplicate_groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


EXACT_COPY_REPORT_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        sha256(regexp_replace(coalesce(text, ''), '[ \t-\r]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranking AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
    row_number() OVER ranking = 1 AS kept, text_sha256
FROM digests WINDOW ranking AS (PARTITION BY text_sha256 ORDER BY size DESC, doc_id NULLS LAST)
"""


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    duplicate_groups = find_near_copies(read_documents(spark, data_dir))
    return duplicate_groups.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to a classifier trained on the crawl.

    Both the word counts and the allow/block training labels for sites are derived from the pages' own text.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    lexicon = urls.count_words(pages.select(urls.extract_visible_text().alias("text")))
    segmented_hosts = urls.segment_hosts(pages.select(urls.host_and_path()), lexicon)
    classifier = urls.train_classifier(urls.label_by_text(pages), segmented_hosts)
    return urls.classify_urls(pages, segmented_hosts, classifier, URL_RULES)


def shard_report(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Return each document's shard, slot, and shard if one more were added. Assignment depends only on ``doc_id``."""
    size = F.octet_length("text").cast("long") + 1
    checksum = F.crc32(F.col("text").cast("binary"))
    digests = select_texts(read_documents(spark, data_dir)).select(
        "doc_id", size, checksum
    )
    return assign_shards(
        materialize_step(digests.toDF("doc_id", "size", "text_crc32")),
        build_uniform_tree(n_shards),
    ).select(
        "row.*",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        choose_shard(F.col("row.doc_id"), build_uniform_tree(n_shards + 1)).alias(
            "grown_shard"
        ),
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each longer word in the documents to the much more frequent word it may be a misspelling of."""
    return group_spellings(extract_word_occurrences(read_documents(spark, data_dir)))


def describe_nodes(trie: Trie) -> DataFrame:
    """Return one row per trie node, uniquely keyed by its minimum ``conv_id`` and its ``depth``."""
    count_cols = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    return with_end_digests(trie).select(
        "conv_id", "depth", "parent_conv_id", *count_cols, "ends_sha256"
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, how many conversations share it, and the potential token savings."""
    return describe_nodes(build_trie(read_conversations(spark, data_dir)))
