"""Shared parsing and validation for fetched pages. An invalid page yields no data and has a rejection reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.html import Field, Tag, from_html, has_descendant, record
from matchlake.operators.rows import evaluate_once

DOWNLOAD = "download"
SERVER_ERROR = "server_error"
NOT_MATCH_PAGE = "not_match_page"
MALFORMED = "malformed"
# An otherwise valid page that would produce a table row over the size limit.
OVERSIZED = "oversized"

FETCH_KEY = ["kind", "fetch_id"]

# The ``kind`` value for match pages in tables shared with listing pages.
MATCH = "match"


def read_layout(pages: DataFrame, **fields: Field) -> DataFrame:
    """Replace ``html`` with the raw ``page``, its ``page_text``, and a ``failure`` reason if the fetch failed."""
    layout = record(error=has_descendant(Tag("div", "error-500")), **fields)
    raw = from_html(
        pages.withColumn("failure", F.when(F.isnull("html"), DOWNLOAD)), layout
    )
    return raw.withColumn(
        "failure", F.coalesce("failure", F.when(F.col("page.error"), SERVER_ERROR))
    )


def with_validation_result(
    raw: DataFrame, keep: list[str], fault: Column, **data_cols: Column
) -> DataFrame:
    """Select the ``keep`` columns, the rejection ``reason``, and ``data_cols``, which are null for invalid pages."""
    is_valid = F.isnull("reason")
    values = [F.when(is_valid, value).alias(name) for name, value in data_cols.items()]
    return raw.withColumn("reason", F.coalesce("failure", fault)).select(
        *keep, evaluate_once("reason", *values)
    )


def any_null(*values: Column) -> Column:
    """Check whether any of the given values is null."""
    return F.array_contains(F.array(*map(F.isnull, values)), True)


def with_kind(pages: DataFrame) -> DataFrame:
    """Add the ``kind`` column to match pages. Listing pages already have it and are returned unchanged."""
    return pages if "kind" in pages.columns else pages.withColumn("kind", F.lit(MATCH))


def rejections(parsed: DataFrame) -> DataFrame:
    """Return ``kind, fetch_id, batch, mid, reason`` for each parsed listing or match page that is invalid."""
    mid = (
        F.col("mid")
        if "mid" in parsed.columns
        else F.lit(None).cast("string").alias("mid")
    )
    return (
        with_kind(parsed)
        .filter(F.isnotnull("reason"))
        .select(*FETCH_KEY, "batch", mid, "reason")
    )
