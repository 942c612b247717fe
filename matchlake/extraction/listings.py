"""Parse and validate listing pages, the paginated lists of results and tournaments.

A *listing* is the set of pages returned by one query in one crawl run. Its entries are reliable only if it is
*complete*: every page is present, is valid, and reports the same total.
"""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.extraction.pages import (
    MALFORMED,
    any_null,
    read_layout,
    with_validation_result,
)
from matchlake.functions.dates import millis_to_seconds
from matchlake.functions.html import (
    PAGE_TEXT,
    Tag,
    attribute,
    each,
    first,
    as_excerpt,
    record,
    spelled,
    text,
)
from matchlake.functions.text import long_integer, segment, drop_last_chars
from matchlake.operators.joins import skew_join
from matchlake.operators.rows import let
from matchlake.website import (
    LISTING_KINDS,
    RESULTS,
    TOURNAMENTS,
    ListingKind,
    lookup_by_kind,
)

LISTING_KEY = ["kind", "batch", "listing_id"]
PAGE_ORDER = ["batch", "listing_id", "page_offset", "fetch_id"]
ARRIVAL_ORDER = [*PAGE_ORDER, "pos"]
COMPLETE = "whole"
WAITING = "waiting"

# The site's placeholders for a missing tournament logo and a non-cash prize.
_NO_LOGO = "noLogo"
_NON_CASH_PRIZE = "Other"

_IMAGE = Tag("img")
_SOURCE = as_excerpt(attribute("src"))
_TITLE = as_excerpt(attribute("title"))
_TEAM = record(name=text(), logo=first(_IMAGE, _SOURCE))
_RESULT = record(
    millis=attribute("data-zonedgrouping-entry-unix"),
    link=first(Tag("a"), as_excerpt(attribute("href"))),
    team1=first(Tag("div", "line-align team1"), _TEAM),
    team2=first(Tag("div", "line-align team2"), _TEAM),
    score=first(Tag("td", "result-score"), text(strip=False)),
    event=first(
        Tag("img", inside=Tag("td", "event")), record(name=_TITLE, logo=_SOURCE)
    ),
    extra=first(Tag("td", "star-cell"), text()),
)
_CELL, _SPAN = Tag("td"), Tag("span")
_VENUE = record(
    flag=first(_SPAN, first(_IMAGE, _TITLE)),
    place=first(_SPAN, text(), skip=1),
    millis=first(_SPAN, as_excerpt(attribute("data-unix")), skip=4),
)
_TOURNAMENT = record(
    link=attribute("href"),
    cells=each(_CELL, text(), most=4),
    venue=first(_CELL, _VENUE, skip=4),
)


def _parse_result(raw: Column, spell: Callable[[Column], Column]) -> dict[str, Column]:
    """Parse the fields of a result entry. Missing fields are null."""
    return {
        "matchid": segment(spell(raw["link"]), 2),
        "timestamp": millis_to_seconds(long_integer(raw["millis"])),
        "id1": segment(spell(raw["team1"]["logo"]), -1),
        "name1": spell(raw["team1"]["name"]),
        "id2": segment(spell(raw["team2"]["logo"]), -1),
        "name2": spell(raw["team2"]["name"]),
        "score": spell(raw["score"]),
        "eventid": drop_last_chars(
            segment(spell(raw["event"]["logo"]), -1), len(".png")
        ),
        "eventname": spell(raw["event"]["name"]),
        "extra": spell(raw["extra"]),
    }


def _parse_tournament(
    raw: Column, spell: Callable[[Column], Column]
) -> dict[str, Column]:
    """Parse the fields of a tournament entry. Missing fields are null."""
    name, teams, prize, event_type = (
        spell(F.get(raw["cells"], index)) for index in range(4)
    )
    venue = raw["venue"]
    amount = F.replace(F.replace(prize, F.lit("$")), F.lit(","))
    return {
        "id": segment(raw["link"], -2),
        "name": name,
        "teams": teams,
        "prize": F.when(amount == _NON_CASH_PRIZE, -1).otherwise(long_integer(amount)),
        "type": event_type,
        "flag": spell(venue["flag"]),
        "loc": drop_last_chars(spell(venue["place"]), len(" |")),
        "timestamp": millis_to_seconds(long_integer(spell(venue["millis"]))),
    }


_ENTRY_LAYOUTS = {
    RESULTS: each(Tag("div", "result-con"), _RESULT),
    TOURNAMENTS: each(Tag("a", "small-event"), _TOURNAMENT),
}
_ENTRY_PARSERS = {RESULTS: _parse_result, TOURNAMENTS: _parse_tournament}


@cache
def _has_malformed_entry(kind: ListingKind) -> Column:
    """Check for missing fields one entry at a time, since an unclosed entry contains the text of all later ones."""

    def check_entries(page_text: Column) -> Column:
        parse_entry = partial(_ENTRY_PARSERS[kind], spell=partial(spelled, page_text))
        return F.exists(
            f"page.{kind.name}", lambda raw: any_null(*parse_entry(raw).values())
        )

    return let(F.col(PAGE_TEXT), check_entries)


@cache
def _entry_columns(kind: ListingKind) -> list[Column]:
    fields = _ENTRY_PARSERS[kind](F.col("entry"), partial(spelled, F.col(PAGE_TEXT)))
    if kind == RESULTS:
        fields["eventid"] = F.nullif(fields["eventid"], F.lit(_NO_LOGO))
    return [value.alias(name) for name, value in fields.items()]


def filter_by_kind(
    df: DataFrame, kinds: tuple[ListingKind, ...] = LISTING_KINDS
) -> DataFrame:
    """Filter listings or listing pages to the given kinds."""
    return df.filter(F.col("kind").isin([kind.name for kind in kinds]))


def parse_listing_pages(
    pages: DataFrame, kinds: tuple[ListingKind, ...] = LISTING_KINDS
) -> DataFrame:
    """Return one row per page of the given kinds, with ``html`` replaced by the parsed fields.

    ``reason`` is null for a valid page. Only valid pages have ``numbers`` (1, 100, 250 for the pagination text
    ``1 - 100 of 250``), ``total``, ``n_entries``, and the inputs to ``page_entries``: ``page_text`` and the raw
    entries, in a column named after the page's kind. A single malformed entry invalidates the whole page.
    """
    raw = read_layout(
        filter_by_kind(pages, kinds),
        counter=first(Tag("div", "pagination-top"), text()),
        **{kind.name: _ENTRY_LAYOUTS[kind] for kind in kinds},
    )
    tokens = F.split(spelled(F.col(PAGE_TEXT), F.col("page.counter")), " ")
    numbers = F.transform(
        F.filter(tokens, lambda _, index: index % 2 == 0), long_integer
    )
    is_malformed = (
        F.isnull("numbers")
        | F.exists("numbers", F.isnull)
        | lookup_by_kind(_has_malformed_entry, kinds)
    )
    return with_validation_result(
        raw.withColumn("numbers", numbers),
        keep=pages.drop("html").columns,
        fault=F.when(is_malformed, MALFORMED),
        numbers=F.col("numbers"),
        total=F.try_element_at("numbers", F.lit(-1)),
        n_entries=lookup_by_kind(lambda kind: F.array_size(f"page.{kind.name}"), kinds),
        page_text=F.col(PAGE_TEXT),
        **{
            kind.name: F.when(F.col("kind") == kind.name, F.col(f"page.{kind.name}"))
            for kind in kinds
        },
    )


def page_entries(parsed: DataFrame, kind: ListingKind, *keep: str) -> DataFrame:
    """Explode valid pages of a kind to one row per entry: the ``keep`` columns, ``pos`` in the page, and its fields."""
    entries = parsed.select(
        *keep, PAGE_TEXT, F.posexplode(kind.name).alias("pos", "entry")
    )
    return entries.select(*keep, "pos", *_entry_columns(kind))


def _extract_entries(pages: DataFrame, kind: ListingKind) -> DataFrame:
    return page_entries(
        parse_listing_pages(pages.select("fetch_id", "kind", "html"), (kind,)),
        kind,
        "fetch_id",
    )


def extract_results(pages: DataFrame) -> DataFrame:
    """Extract all results from valid pages, keyed by ``fetch_id`` and ``pos``, without deduplicating."""
    return _extract_entries(pages, RESULTS)


def extract_tournaments(pages: DataFrame) -> DataFrame:
    """Extract all tournaments from valid pages, keyed by ``fetch_id`` and ``pos``, without deduplicating."""
    return _extract_entries(pages, TOURNAMENTS)


def extract_pagination(pages: DataFrame) -> DataFrame:
    """Extract each valid page's pagination counter, which reports the size of its listing."""
    keys = ["fetch_id", *LISTING_KEY, "page_offset"]
    parsed = parse_listing_pages(pages.select(*keys, "html"))
    return parsed.filter(F.isnull("reason")).select(
        *keys, "numbers", "total", "n_entries"
    )


def page_counters(pages: DataFrame) -> DataFrame:
    """Parse pages and select only the columns that ``listing_states`` needs."""
    keys = [*LISTING_KEY, "page_offset"]
    return parse_listing_pages(pages.select(*keys, "html")).select(
        *keys, "reason", "total"
    )


def listing_states(parsed: DataFrame) -> DataFrame:
    """Return one row per listing with its received and expected page counts, reported totals and ``state``.

    The state is the first match among ``bad_page``, ``total_changed`` (the site changed during the
    crawl), ``waiting`` (a page is missing) and ``whole``. Offsets are counted rather than collected, so a
    listing may have any number of pages. The input is scanned twice, so materialise it first.
    """
    page_size = lookup_by_kind(lambda kind: kind.page_size)
    offset = F.col("page_offset")
    totals = parsed.groupBy(LISTING_KEY).agg(
        F.count("*").alias("n_pages"),
        F.count("reason").alias("n_bad"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
    )
    last_entry_index = F.greatest("max_total", F.lit(1)) - 1
    is_received = (
        F.isnull("reason")
        & offset.between(0, last_entry_index)
        & (offset % page_size == 0)
    )
    state = (
        F.when(F.col("n_bad") > 0, "bad_page")
        .when(F.col("min_total") != F.col("max_total"), "total_changed")
        .when(F.col("n_received") < F.col("n_expected"), WAITING)
        .otherwise(COMPLETE)
    )
    return (
        skew_join(parsed, totals, LISTING_KEY)
        .groupBy(totals.columns)
        .agg(F.count_distinct(F.when(is_received, offset)).alias("n_received"))
        .withColumn(
            "n_expected", F.call_function("div", last_entry_index, page_size) + 1
        )
        .withColumn("state", state)
    )


def listing_failure_reason() -> Column:
    """Map the ``state`` of a listing that is still incomplete after its crawl run to a failure ``reason``."""
    return (
        F.when(F.col("state") == WAITING, "missing_page")
        .otherwise(F.col("state"))
        .alias("reason")
    )


def failed_listings(states: DataFrame) -> DataFrame:
    """Return the listings of a finished crawl run that must be refetched, each with its ``reason``."""
    return states.filter(F.col("state") != COMPLETE).select(
        *LISTING_KEY,
        listing_failure_reason(),
        "n_pages",
        "n_bad",
        "min_total",
        "max_total",
    )


def complete_listing_entries(
    parsed: DataFrame, states: DataFrame, kind: ListingKind
) -> DataFrame:
    """Return the entries of complete listings of the given kind, with their arrival order columns."""
    complete_listings = states.filter(F.col("state") == COMPLETE)
    pages = skew_join(
        parsed.filter(F.col("kind") == kind.name),
        complete_listings,
        LISTING_KEY,
        "semi",
    )
    return page_entries(pages, kind, *PAGE_ORDER)
