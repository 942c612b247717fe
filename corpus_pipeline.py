"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the table directory. All but the last preserve the input
columns, so their output can be saved, inspected and used to resume the pipeline. See the ``matchlake.llm`` operators
for edge-case handling; null and empty texts are dropped in the first stage.
"""

from pyspark.sql import DataFrame, SparkSession

from matchlake.llm.columns import materialize_step
from matchlake.llm.exact_copies import drop_exact_copies
from matchlake.llm.near_copies import drop_near_copies
from matchlake.llm.quality import drop_low_quality
from matchlake.llm.queries import pack_documents, read_documents
from matchlake.llm.secret_scan import mask_secrets


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outliers for their language and source."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates, linked by similar SimHash fingerprints."""
    return drop_near_copies(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, updating ``n_chars`` where it matched the original text length."""
    return mask_secrets(docs, length_column="n_chars")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into segments packed into 2,048-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", near_dedup),
    ("secret_scans", secret_scans),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing intermediate results to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize_step(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
