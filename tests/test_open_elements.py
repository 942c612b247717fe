"""Tests for pages with repeated unclosed HTML elements. All such pages are deliberately corrupted."""

import re
import tracemalloc
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchlake.extraction import listings, matches
from matchlake.functions.html import _TagIndex, record
from matchlake.queries import maintenance, pages
from matchlake.sources.store import Store
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.made_up import (
    detail,
    line,
    listing_fetch,
    match_fetch,
    result,
    tournament,
    write_tables,
)
from tests.support.markup import (
    listing_page,
    match_page,
    render_result_entry,
    render_tournament_entry,
)
from tests.support.plain_pages import read_page

LARGE_REPEAT_COUNT = 2_000
SMALL_REPEAT_COUNT = 5
FILLER = "x" * 100

VALID_MATCH_PAGE = match_page(
    detail(stats=[line()]), [detail(map="Belfry", sid="700", stats=[line()])]
)
VALID_LISTING_PAGE = listing_page([result()])
_HEADER = match_page(detail()).removesuffix("</div></div></body></html>")
_OPEN_MATCH_WITH_STATS = VALID_MATCH_PAGE.removesuffix(
    "</div></div></div></body></html>"
)
_OPEN_STATS_SECTION = f'{_HEADER}<div class="matchstats">'
_PAGINATION = '<div class="pagination-top">1 - 1 of 1</div>'

_HEADER_ROW = '<tr class="header-row"><td class="c"><a class="team" href="/team/1/a"></a></td></tr>'
_PLAYER_CELL = '<td class="players"><a href="/player/2/b"></a></td>'
_MINIMAL_STATS_BLOCK = f'<div id="a-content"><table><tr class="header-row"><td class="c"></td></tr><tr><td class="c">{FILLER}'
_OPEN_TABLE = f'<table>{_HEADER_ROW}<tr>{_PLAYER_CELL}<td class="c">{FILLER}'
_OPEN_ROW = f'<table>{_HEADER_ROW}<tr>{_PLAYER_CELL}<td class="c">1</td>'
_MAP_HOLDER = '<div class="mapholder"><b class="mapname">#</b><div class="results">won</div></div>'
_MAP_TAB = '<div class="dynamic-map-name-full" id="#">#'


def _strip_end_tags(markup: str) -> str:
    return re.sub("</[^>]*>", "", markup) + FILLER


@cache
def corrupted(n: int) -> dict[str, tuple[str, str, str | None]]:
    """Map each case name to (kind, HTML, rejection reason) for a page that repeats unclosed elements ``n`` times."""

    def repeat_markup(markup: str) -> str:
        return "".join(markup.replace("#", str(index)) for index in range(n))

    result_html = render_result_entry(result())
    tournament_html = render_tournament_entry(tournament())
    long_text = "x" * 10 * n
    unclosed_cells = repeat_markup("<td class=c#>")
    wide_table = f'<table><tr class="header-row"><a class="team" href="/team/1/a"></a>{unclosed_cells}</tr>'
    played_maps = repeat_markup(
        f"{_MAP_HOLDER}{_MAP_TAB}</div><p id=#-content>{_OPEN_ROW}"
    )
    match_cases = {
        "blocks alone": (
            '<div class="contentCol">' + repeat_markup(_MINIMAL_STATS_BLOCK),
            "not_match_page",
        ),
        "blocks of no map": (
            _OPEN_MATCH_WITH_STATS + repeat_markup(_MINIMAL_STATS_BLOCK),
            None,
        ),
        "incomplete blocks": (
            _OPEN_STATS_SECTION
            + repeat_markup(_MINIMAL_STATS_BLOCK.replace("a-", "all-")),
            "malformed",
        ),
        "complete blocks": (
            _OPEN_STATS_SECTION
            + repeat_markup(f'<div id="all-content">{_OPEN_TABLE}{FILLER * 2}'),
            None,
        ),
        "blocks of maps": (
            f"{_OPEN_MATCH_WITH_STATS}{played_maps}<p id=last>{_OPEN_ROW}",
            None,
        ),
        "blocks around a table": (
            _OPEN_MATCH_WITH_STATS
            + repeat_markup('<p id="a-content">')
            + f'<p id="{long_text}">{_OPEN_ROW}',
            None,
        ),
        "header rows": (
            f'{_OPEN_STATS_SECTION}<p id="all-content">'
            + repeat_markup("<table><tr class=header-row><td>"),
            "malformed",
        ),
        "rows around cells": (
            f'{_OPEN_STATS_SECTION}<p id="all-content"><table>{_HEADER_ROW}</table>{wide_table}{repeat_markup("<tr></tr><tr>")}'
            + f'<td class="players"><a href="/player/2/{long_text}"></a>{unclosed_cells}',
            "malformed",
        ),
        "map boxes": (
            _OPEN_MATCH_WITH_STATS
            + repeat_markup(_strip_end_tags(_MAP_HOLDER) + "<span>"),
            None,
        ),
        "spans": (
            f'{_HEADER}<div class="mapholder">' + repeat_markup(f"<span>{FILLER * 6}"),
            None,
        ),
        "tabs": (
            _OPEN_MATCH_WITH_STATS
            + repeat_markup(
                f'<div class="mapholder"><b class="mapname">{_MAP_TAB[:-1]}'
            )
            + long_text,
            None,
        ),
        "notes": (_HEADER + repeat_markup(f'<div class="veto-box">{FILLER}'), None),
    }
    result_wrappers = repeat_markup(
        '<div class="result-con" data-zonedgrouping-entry-unix="#">'
    )
    result_cases = {
        "results": (
            repeat_markup(
                _strip_end_tags(result_html).replace("<img src", "<img title src")
            ),
            None,
        ),
        "results around one": (
            result_wrappers + result_html.replace("recap", long_text),
            None,
        ),
    }
    tournament_wrappers = repeat_markup('<a class="small-event" href="/events/#/a">')
    tournament_cases = {
        "tournaments": (repeat_markup(_strip_end_tags(tournament_html)), "malformed"),
        "tournaments around one": (
            tournament_wrappers
            + tournament_html.replace('title="', f'title="{long_text}'),
            None,
        ),
    }
    return {
        name: (kind, html if kind == "match" else _PAGINATION + html, reason)
        for kind, cases in {
            "match": match_cases,
            "results": result_cases,
            "tournaments": tournament_cases,
        }.items()
        for name, (html, reason) in cases.items()
    }


FETCH_IDS = {
    name: 2 * index + 1 for index, name in enumerate(corrupted(SMALL_REPEAT_COUNT))
}


def write_corrupted_crawl(output_dir, n: int) -> str:
    """Write crawl tables in which a valid page with an even ``fetch_id`` precedes each corrupted page."""
    listing_fetches, match_fetches = [], []
    for name, (kind, html, _) in corrupted(n).items():
        fetch_id = FETCH_IDS[name]
        if kind == "match":
            match_fetches += [
                match_fetch(fetch_id - 1, VALID_MATCH_PAGE),
                match_fetch(fetch_id, html, mid=name),
            ]
        else:
            listing_fetches += [
                listing_fetch(fetch_id - 1, VALID_LISTING_PAGE),
                listing_fetch(fetch_id, html, kind=kind),
            ]
    existing_rows = [
        result(),
        result("complete blocks", row_no=1),
        result("blocks of no map", row_no=2),
    ]
    return write_tables(
        output_dir,
        listing_pages=listing_fetches,
        match_pages=match_fetches,
        match_results=existing_rows,
    )


@pytest.fixture(scope="module")
def crawl(tmp_path_factory) -> str:
    return write_corrupted_crawl(tmp_path_factory.mktemp("open"), LARGE_REPEAT_COUNT)


@pytest.mark.parametrize("name", FETCH_IDS)
def test_parser_output_and_peak_memory_are_proportional_to_page_size(name):
    layout = record(
        **matches._PAGE,
        **{
            kind.name: entry_layout
            for kind, entry_layout in listings._ENTRY_LAYOUTS.items()
        },
    )
    page = pa.array([corrupted(LARGE_REPEAT_COUNT)[name][1]])
    tracemalloc.start()
    tag_index = _TagIndex(page)
    extracted = layout.read(tag_index, tag_index.roots)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        extracted.nbytes + tag_index.texts.nbytes < 3 * page.nbytes
        and peak_bytes < 40 * page.nbytes
    )


def test_rejected_pages_have_expected_reasons(spark, crawl):
    expected_reasons = {
        FETCH_IDS[name]: reason
        for name, (*_, reason) in corrupted(LARGE_REPEAT_COUNT).items()
        if reason
    }
    assert (
        dict(
            collect_sorted_tuples(
                pages.rejected_pages(spark, crawl), "fetch_id", "reason"
            )
        )
        == expected_reasons
    )


def test_extraction_matches_standard_parser_with_few_unclosed_elements(spark, tmp_path):
    crawl_dir = write_corrupted_crawl(tmp_path, SMALL_REPEAT_COUNT)
    reference_pages = {}
    for name, (kind, html, reason) in corrupted(SMALL_REPEAT_COUNT).items():
        reference_pages[FETCH_IDS[name]] = read_page(kind, html) | {"kind": kind}
        assert reference_pages[FETCH_IDS[name]]["reason"] == reason, name
    for query, kind, field in [
        (pages.extract_matches, "match", "rows"),
        (pages.extract_map_scores, "match", "holders"),
        (pages.extract_results, "results", "entries"),
        (pages.extract_tournaments, "tournaments", "entries"),
    ]:
        expected = [
            {"fetch_id": fetch_id, "pos": pos} | row
            for fetch_id, page in reference_pages.items()
            for pos, row in enumerate(
                page.get(field, []) if page["kind"] == kind else []
            )
        ]
        assert_same_rows(
            query(spark, crawl_dir).filter("fetch_id % 2 = 1").drop("mid"), expected
        )


def test_unclosed_entries_spanning_rest_of_page_are_not_truncated(spark, crawl):
    grouped_by_page = pages.extract_results(spark, crawl).groupBy("fetch_id")
    sizes = {
        row[0]: row[1:]
        for row in grouped_by_page.agg(
            F.count("*"), F.max(F.octet_length("extra"))
        ).collect()
    }
    assert sizes[FETCH_IDS["results"] - 1] == (1, len(result()["extra"]))
    assert sizes[FETCH_IDS["results"]][0] == LARGE_REPEAT_COUNT and sizes[
        FETCH_IDS["results"]
    ][1] > LARGE_REPEAT_COUNT * len(FILLER)


def test_oversized_page_is_rejected_and_other_pages_are_stored(spark, crawl, store):
    valid_rows = read_page("match", VALID_MATCH_PAGE)["rows"]
    expected = [
        {"mid": mid} | row
        for mid in (result()["matchid"], "blocks of no map")
        for row in valid_rows
    ]
    assert_same_rows(maintenance.refresh_matches(spark, crawl, store.root), expected)
    rejected_df = Store(spark, store.root).read("rejected_pages")
    assert collect_sorted_tuples(rejected_df, "mid", "reason") == [
        ("complete blocks", "oversized")
    ]
    assert collect_sorted_tuples(
        pages.extract_map_scores(spark, crawl).filter("mid = 'spans'"), "t1", "t2"
    ) == [(None, None)]


def test_long_text_not_repeated_across_cells_does_not_make_page_oversized(
    spark, tmp_path
):
    def render_page(header_cells: str, cells: str) -> str:
        header = f'<tr class="header-row"><a class="team" href="/team/1/a"></a>{header_cells}</tr>'
        return (
            f'{_OPEN_STATS_SECTION}<p id="all-content">'
            + f"<table>{header}<tr>{_PLAYER_CELL}{cells}</tr></table>" * 2
        )

    columns = "".join(
        f"<td class=c{index}>{index}</td>" for index in range(LARGE_REPEAT_COUNT)
    )
    long_text = FILLER * 6_000
    html_pages = [
        render_page(columns, columns + long_text),
        render_page(
            "<td class=kd></td>" * LARGE_REPEAT_COUNT, f"<td class=kd>{long_text}</td>"
        ),
    ]
    crawl_dir = write_tables(
        tmp_path,
        match_pages=[
            match_fetch(*indexed_page) for indexed_page in enumerate(html_pages)
        ],
    )
    expected = [
        read_page("match", html)["rows"][0] | {"fetch_id": fetch_id}
        for fetch_id, html in enumerate(html_pages)
    ]
    assert_same_rows(
        pages.extract_matches(spark, crawl_dir).drop("mid", "pos"), expected
    )
