"""Small test corpora. All texts, addresses and credentials are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

type Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "row place digest claim identity group kept spans ids box host n_words fingerprint a.b".split()

_SYLLABLES = "ka lo mi ne su ta ri po ve da ön ßa é ny qu".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words_of((text or "").encode().lower().decode())


def age(doc_id: int | None) -> float:
    """Return a sort key that orders by document ID, with nulls last."""
    return float("inf") if doc_id is None else doc_id


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words of one to four syllables, with occasional line breaks."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(word + rng.choice([" "] * 11 + [".\n"]) for word in words).strip()


def make_edge_case_documents() -> list[Document]:
    """Build duplicate texts, rows and IDs, shared passages, nulls, and empty, blank, non-ASCII and very long texts."""
    passage = generate_text(100, 60)
    return [
        *((i, generate_text(i, 20 + 15 * i)) for i in range(8)),
        *(
            (
                20 + i,
                f"{generate_text(20 + i, 10 * i)} {passage} {generate_text(30 + i, 7)}",
            )
            for i in range(4)
        ),
        (40, generate_text(5, 95)),
        (41, generate_text(5, 95).replace(" ", " \t ")),
        (42, generate_text(7, 125).upper()),
        (-3, generate_text(6, 110) + " tail"),
        (50, f"{generate_text(50, 30)} {generate_text(50, 30)}"),
        (50, f"{generate_text(50, 30)} {generate_text(50, 30)}"),
        (50, passage),
        (None, passage),
        (None, generate_text(51, 70)),
        (None, generate_text(51, 70)),
        (None, None),
        (60, None),
        (61, ""),
        (62, " \t\n\v\f\r "),
        (63, "one"),
        (
            64,
            "It's  Ünï\u00a0cödé \u2003 ΟΔΟΣ 日本語 🙂🙂\x00 e\u0301 \x1c\x85 12½ <|endoftext|>x <|startoftext|>\n\n ",
        ),
        (70, generate_text(70, 30_000) + " " + passage),
        (69, generate_text(70, 30_000)[60_000:140_000]),
        (71, "a" * 20_000),
        (72, "la " * 5_000),
        (2**40, "la " * 40),
    ]


def table(
    spark: SparkSession, documents: Iterable[Document], **extra_cols: list
) -> DataFrame:
    """Build a three-partition DataFrame of documents, with any extra columns and ``CONFLICTING_COLUMN_NAMES``."""
    ids, texts = (
        map(list, zip(*rows, strict=True)) if (rows := list(documents)) else ([], [])
    )
    string_cols = {
        "text": texts,
        "lang": ["xx"] * len(ids),
        "source": [None] * len(ids),
    } | extra_cols
    data = {"doc_id": pa.array(ids, pa.int64())} | {
        name: pa.array(values, pa.string()) for name, values in string_cols.items()
    }
    conflicting_cols = [
        F.create_map(F.lit(name), F.lit(1)).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
    ]
    return (
        spark.createDataFrame(pa.table(data))
        .repartition(3)
        .select("*", *conflicting_cols)
    )
