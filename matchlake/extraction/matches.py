"""Parse match pages: the series header, one holder element per map, and the series and map scoreboards.

All transformations operate within a single page's row, so extraction needs no shuffle.

Pages are parsed and validated as offsets and indices rather than materialised scores and lines. This keeps their size
proportional to the HTML, however many elements are unclosed. Excerpts are resolved to text only for a job's output.
"""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.extraction.pages import (
    MALFORMED,
    NOT_MATCH_PAGE,
    OVERSIZED,
    any_null,
    read_layout,
    with_validation_result,
)
from matchlake.functions.dates import millis_to_seconds
from matchlake.functions.html import (
    PAGE_TEXT,
    Tag,
    take_range,
    attribute,
    by_class,
    each,
    first,
    first_class,
    has_descendant,
    parent,
    descendant_range,
    as_excerpt,
    record,
    spelled,
    text,
)
from matchlake.functions.scores import OVERTIME
from matchlake.functions.text import long_integer, segment, drop_last_chars
from matchlake.operators.rows import keep_first, let
from matchlake.schemas import DETAIL_COLUMNS, NAMED_CELLS, SERIES

# Spark rows and Parquet pages must be under 2 GiB. Leave headroom, as a row is copied into a larger one on write.
MAX_ROW_BYTES = 1 << 30

_BYTES_PER_CELL = 48
_IDS_PER_LINE = 3
# A scoreboard block's id is its tab's id plus this suffix.
_BLOCK_SUFFIX = "-content"
_REQUIRED_HEADER_FIELDS = (
    "id1",
    "name1",
    "id2",
    "name2",
    "t1",
    "t2",
    "time",
    "eventid",
)

_LINK = attribute("href")
_LABELLED = record(label=first_class(), text=text(strip=False))
_TEAM = record(
    link=first(Tag("a"), _LINK),
    name=first(Tag("a"), first(Tag("img"), attribute("alt"))),
    outcome=first(Tag("div", after=Tag("a")), _LABELLED),
)
_TEAMS_BOX = record(
    team1=first(Tag("div", "team1-gradient"), _TEAM),
    team2=first(Tag("div", "team2-gradient"), _TEAM),
    millis=first(Tag("div", "time"), attribute("data-unix")),
    event=first(Tag("a", inside=Tag("div", "event")), _LINK),
)
_MAP_BOX = Tag("div", "mapholder")
_SCORE_SPAN = Tag("span", inside=_MAP_BOX)
_MAP_HOLDER = record(
    map=first(Tag(classes="mapname"), text()),
    spans=descendant_range(_SCORE_SPAN),
    results=first(Tag("div", "results"), text()),
)
_HEADER_ROW = Tag("tr", "header-row")
_HEADING = Tag("td", inside=_HEADER_ROW)
_LINE_ROW = Tag("tr", after=Tag("tr"))
_CELL = Tag(inside=_LINE_ROW)
_ROW = record(
    player=first(Tag("a", inside=Tag("td", "players")), as_excerpt(_LINK)),
    text=text(strip=False),
    cells=descendant_range(_CELL),
    has_rows=has_descendant(_LINE_ROW),
)
_TABLE = record(
    parent_id=parent(as_excerpt(attribute("id"))),
    team=first(Tag("a", "team", inside=_HEADER_ROW), as_excerpt(_LINK)),
    header=first(_HEADER_ROW, descendant_range(_HEADING)),
    rows=descendant_range(_LINE_ROW),
)
_BLOCK = record(id=attribute("id"), tables=each(Tag("table"), _TABLE, most=2))
_CONTENT = record(
    lead=first(Tag("div"), record(label=first_class())),
    box=first(Tag("div", "teamsBox"), _TEAMS_BOX),
    demo=first(Tag("a", "flexbox"), _LINK),
    notes=each(Tag("div", "veto-box"), text(), most=2),
    detailed_stats=first(
        Tag("div", "matchstats"), has_descendant(Tag(classes="stats-detailed-stats"))
    ),
    holders=each(_MAP_BOX, _MAP_HOLDER),
    tabs=each(
        Tag("div", "dynamic-map-name-full", inside=Tag(classes="matchstats")),
        record(map=text(), id=attribute("id")),
    ),
    blocks=each(Tag(id_suffix=_BLOCK_SUFFIX), _BLOCK),
)
# An unclosed holder, table or row contains the contents of all later ones, so store those once per page in ``lists``.
_LISTS = record(
    spans=each(_SCORE_SPAN, _LABELLED),
    headings=each(_HEADING, first_class()),
    rows=each(_LINE_ROW, _ROW),
    cells=each(_CELL, by_class(text())),
)
_PAGE = {"content": first(Tag("div", "contentCol"), _CONTENT), "lists": _LISTS}


def _with_excerpt_resolver(
    build_expr: Callable[[Callable[[Column], Column]], Column],
) -> Column:
    """Call ``build_expr`` with a function that resolves the page's excerpts to text."""
    return let(
        F.col(PAGE_TEXT), lambda page_text: build_expr(partial(spelled, page_text))
    )


def _parse_series_header(content: Column, spell: Callable[[Column], Column]) -> Column:
    """Parse the series header into a struct."""
    teams_box = content["box"]
    teams = {side: teams_box[f"team{side}"] for side in (1, 2)}
    fields = []
    for side, team in teams.items():
        fields += [
            segment(team["link"], -2).alias(f"id{side}"),
            team["name"].alias(f"name{side}"),
        ]
    for side, team in teams.items():
        outcome = team["outcome"]
        fields.append(
            F.concat(outcome["label"], F.lit(":"), spell(outcome["text"])).alias(
                f"t{side}"
            )
        )
    has_detailed_stats = content["detailed_stats"]
    return F.struct(
        *fields,
        millis_to_seconds(long_integer(teams_box["millis"])).alias("time"),
        segment(teams_box["event"], -2).alias("eventid"),
        segment(content["demo"], -1).alias("demoid"),
        spell(F.get(content["notes"], 0)).alias("mapinfo"),
        spell(F.get(content["notes"], 1)).alias("veto"),
        F.when(F.isnull(has_detailed_stats), False)
        .when(has_detailed_stats, True)
        .alias("advstats"),
    )


def _spans(holder: Column) -> Column:
    return take_range(F.col("lists.spans"), holder["spans"])


def _table_header(table: Column) -> Column:
    return take_range(F.col("lists.headings"), table["header"])


def _unmapped_headers(header: Column) -> Column:
    """Return the header names that have no dedicated field and are stored in ``other``."""
    return F.filter(header, lambda name: ~name.isin(*NAMED_CELLS.values()))


def _rows(table: Column) -> Column:
    return take_range(F.col("lists.rows"), table["rows"])


def _cells(row: Column) -> Column:
    """Return a ``name, value`` pair for each CSS class of each element in a row, in document order."""
    return F.flatten(take_range(F.col("lists.cells"), row["cells"]))


def _index_of(values: Column, value: Column) -> Column:
    """Return the zero-based index of a value's first occurrence, or -1 if absent, for which ``get`` returns null."""
    return (F.array_position(values, value) - 1).cast("int")


def _array_sum_by(items: Column, size_fn: Callable[[Column], Column]) -> Column:
    return F.aggregate(items, F.lit(0.0), lambda total, item: total + size_fn(item))


def _packed_scores(holder: Column, spell: Callable[[Column], Column]) -> Column:
    """Build ``t1, t2`` for a map holder. Its spans, excluding empty ones and punctuation, alternate between teams."""

    def to_token(span: Column) -> Column:
        labelled = F.concat(
            F.coalesce(span["label"], F.lit(OVERTIME)), F.lit(":"), spell(span["text"])
        )
        return F.when(spell(span["text"]).rlike(r"\A[^():;]+\z"), labelled)

    def pack_side(tokens: Column, side: int) -> Column:
        return F.array_join(
            F.filter(tokens, lambda _, index: index % 2 == side - 1), ";"
        ).alias(f"t{side}")

    tokens = F.array_compact(F.transform(_spans(holder), to_token))
    return let(
        tokens, lambda tokens: F.struct(pack_side(tokens, 1), pack_side(tokens, 2))
    )


def _played_maps(content: Column) -> Column:
    """Return the map holders that have a result, a tab and a scoreboard, adding the scoreboard's ``block`` index."""

    def hash_excerpt(excerpt: Column) -> Column:
        # Compare hashes because each unclosed name element can be as long as the page.
        return F.sha2(spelled(F.col(PAGE_TEXT), excerpt), 256)

    def find_block_index(tab: Column) -> Column:
        return _index_of(
            content["blocks"]["id"], F.concat(tab["id"], F.lit(_BLOCK_SUFFIX))
        )

    def with_block_indices(tabs: Column) -> Column:
        def with_block_index(holder: Column) -> Column:
            return holder.withField(
                "block",
                F.get(
                    tabs["blocks"],
                    _index_of(tabs["names"], hash_excerpt(holder["map"])),
                ),
            )

        return F.transform(content["holders"], with_block_index)

    def is_played(holder: Column) -> Column:
        return (
            F.isnotnull(content["detailed_stats"])
            & (holder["results"]["length"] > 0)
            & (holder["block"] >= 0)
        )

    name_hashes = F.reverse(
        F.transform(content["tabs"], lambda tab: hash_excerpt(tab["map"]))
    ).alias("names")
    reversed_tabs = F.struct(
        name_hashes,
        F.reverse(F.transform(content["tabs"], find_block_index)).alias("blocks"),
    )
    return F.filter(let(reversed_tabs, with_block_indices), is_played)


def _used_block_indices() -> Column:
    """Return the block indices of the series and the played maps, or null if the page has no scoreboards."""
    series_index = F.col("series_block")
    return F.when(
        F.isnotnull(series_index),
        F.array_distinct(F.array_prepend("played.block", series_index)),
    )


def _row_map_holders() -> Column:
    """Return the map holder for each of a page's output rows, starting with null for the series row."""
    return F.array_prepend("played", F.lit(None))


def _tables(block_index: Column) -> Column:
    return F.get("blocks", block_index)["tables"]


def _is_complete(table: Column, spell: Callable[[Column], Column]) -> Column:
    """Check that a table has every field its lines require. A row with nested rows contains all of their cells."""

    def all_rows_complete(names: Column) -> Column:
        def is_row_complete(row: Column) -> Column:
            has_cells = row["has_rows"] | (
                F.array_size(F.array_except(names, _cells(row)["name"])) == 0
            )
            return F.isnotnull(segment(spell(row["player"]), -2)) & has_cells

        return F.forall(names, F.isnotnull) & F.forall(_rows(table), is_row_complete)

    shared_fields = (
        table["parent_id"],
        table["header"],
        segment(spell(table["team"]), -2),
    )
    return ~any_null(*shared_fields) & let(
        F.array_distinct(_table_header(table)), all_rows_complete
    )


def _parse_scoreboard_lines(table: Column, spell: Callable[[Column], Column]) -> Column:
    """Parse the scoreboard lines of a complete table. Cells are matched by CSS class, not by position."""

    def build_line(shared: Column, row: Column, cells: Column, names: Column) -> Column:
        def get_value(name: Column) -> Column:
            return spell(F.get(cells, _index_of(names, name))["value"])

        other = F.transform(
            shared["unnamed"],
            lambda name: F.struct(name.alias("name"), get_value(name).alias("value")),
        )
        return F.struct(
            *(shared[name].alias(name) for name in ("sid", "tid")),
            segment(spell(row["player"]), -2).alias("pid"),
            *(get_value(shared[field]).alias(field) for field in NAMED_CELLS),
            other.alias("other"),
        )

    def build_lines(shared: Column) -> Column:
        def parse_row(row: Column) -> Column:
            return let(
                _cells(row),
                lambda cells: let(
                    cells["name"], lambda names: build_line(shared, row, cells, names)
                ),
            )

        return F.transform(_rows(table), parse_row)

    def build_shared_fields(header: Column) -> Column:
        return F.struct(
            drop_last_chars(spell(table["parent_id"]), len(_BLOCK_SUFFIX)).alias("sid"),
            segment(spell(table["team"]), -2).alias("tid"),
            *(
                F.when(F.array_contains(header, name), name).alias(field)
                for field, name in NAMED_CELLS.items()
            ),
            _unmapped_headers(header).alias("unnamed"),
        )

    return let(let(_table_header(table), build_shared_fields), build_lines)


@cache
def _block_lines() -> Column:
    """Return the scoreboard lines of the block at index ``block``, or null if there is no such block."""
    tables = _tables(F.col("block"))
    return _with_excerpt_resolver(
        lambda spell: F.flatten(
            F.transform(tables, lambda table: _parse_scoreboard_lines(table, spell))
        )
    )


@cache
def _holder_scores() -> Column:
    """Return the packed scores for the ``holder`` column."""
    return _with_excerpt_resolver(partial(_packed_scores, F.col("holder")))


def _failure_reason(content: Column, spell: Callable[[Column], Column]) -> Column:
    """Return why a downloaded page is invalid, or null. A page without scoreboards only needs a valid header."""

    def is_valid_block(block_index: Column) -> Column:
        has_both_teams = F.array_size(_tables(block_index)).eqNullSafe(2)
        return has_both_teams & F.forall(
            _tables(block_index), lambda table: _is_complete(table, spell)
        )

    is_wrong_page_type = F.isnotnull(content["lead"]) & ~content["lead"][
        "label"
    ].eqNullSafe("match-page")
    has_incomplete_header = any_null(
        *(F.col(f"series.{name}") for name in _REQUIRED_HEADER_FIELDS)
    )
    has_incomplete_stats = F.isnotnull("series_block") & (
        F.exists("holders.map", F.isnull)
        | F.exists(content["tabs"]["id"], F.isnull)
        | ~F.forall(_used_block_indices(), is_valid_block)
    )
    return F.when(is_wrong_page_type, NOT_MATCH_PAGE).when(
        has_incomplete_header | has_incomplete_stats, MALFORMED
    )


def _score_bytes(holder: Column) -> Column:
    return _array_sum_by(_spans(holder), lambda span: span["text"]["length"])


def _table_bytes(table: Column, exact: Column) -> Column:
    """Size a table's lines in bytes, using excerpt lengths if ``exact``, else the row's text length as a cell bound."""

    def sum_line_bytes(header: Column) -> Column:
        def sum_cell_bytes(cells: Column, names: Column) -> Column:
            return _array_sum_by(
                header,
                lambda name: F.get(cells, _index_of(names, name))["value"]["length"],
            )

        def estimate_row_bytes(row: Column) -> Column:
            exact_bytes = let(
                _cells(row),
                lambda cells: let(
                    cells["name"], lambda names: sum_cell_bytes(cells, names)
                ),
            )
            upper_bound = row["text"]["length"].cast("double") * F.array_size(header)
            return (
                F.when(exact, exact_bytes).otherwise(upper_bound)
                + row["player"]["length"]
            )

        label_bytes = _array_sum_by(
            header, lambda name: F.octet_length(name) + _BYTES_PER_CELL
        )
        line_overhead = (
            label_bytes + table["parent_id"]["length"] + table["team"]["length"]
        )
        return line_overhead * table["rows"]["count"] + _array_sum_by(
            _rows(table), estimate_row_bytes
        )

    def get_stored_headers(header: Column) -> Column:
        return F.concat(
            F.array_intersect(header, F.lit(list(NAMED_CELLS.values()))),
            _unmapped_headers(header),
        )

    return let(let(_table_header(table), get_stored_headers), sum_line_bytes)


def _is_oversized() -> Column:
    """Check whether a valid page would produce a row larger than ``MAX_ROW_BYTES``.

    Most pages would fit even if every value were as long as the full page text. For the rest, cells are looked up only
    for rows whose cheap upper bound exceeds the limit.
    """

    def estimate_row_bytes(holder: Column, exact: Column) -> Column:
        tables = _tables(F.coalesce(holder["block"], "series_block"))
        return F.coalesce(_score_bytes(holder), F.lit(0)) + _array_sum_by(
            tables, lambda table: _table_bytes(table, exact)
        )

    def is_too_large(holder: Column) -> Column:
        return F.forall(
            F.lit([False, True]),
            lambda exact: estimate_row_bytes(holder, exact) > MAX_ROW_BYTES,
        )

    n_spans, n_headings, n_rows = (
        F.array_size(f"lists.{name}") for name in ("spans", "headings", "rows")
    )
    max_value_count = n_spans + 2.0 * n_rows * (n_headings + _IDS_PER_LINE)
    max_value_bytes = (
        F.octet_length(PAGE_TEXT)
        + F.octet_length(F.array_join("lists.headings", ""))
        + _BYTES_PER_CELL
    )
    return F.when(
        max_value_count * max_value_bytes > MAX_ROW_BYTES,
        F.exists(_row_map_holders(), is_too_large),
    )


@cache
def _page_expressions() -> tuple[dict[str, Column], dict[str, Column]]:
    """Build a raw page's parsed columns and the validation columns derived from them. Cached, as they are large."""
    content = F.col("page.content")
    series_index = _index_of(content["blocks"]["id"], F.lit(SERIES + _BLOCK_SUFFIX))
    parsed_cols = {
        "series": _with_excerpt_resolver(partial(_parse_series_header, content)),
        "holders": content["holders"],
        "blocks": content["blocks"],
        "lists": F.col("page.lists"),
        "series_block": F.when(F.isnotnull(content["detailed_stats"]), series_index),
        "played": _played_maps(content),
    }
    return parsed_cols, {
        "fault": _with_excerpt_resolver(partial(_failure_reason, content)),
        "oversized": _is_oversized(),
    }


def _parse(pages: DataFrame, failure_reason: Column) -> DataFrame:
    parsed_cols, validation_cols = _page_expressions()
    raw = (
        read_layout(pages, **_PAGE)
        .withColumns(parsed_cols)
        .withColumns(validation_cols)
    )
    return with_validation_result(
        raw,
        pages.drop("html").columns,
        failure_reason,
        **{name: F.col(name) for name in (*parsed_cols, PAGE_TEXT)},
    )


def validate_match_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page, with ``html`` replaced by the parsed fields. No size limit is applied.

    ``reason`` is null for a valid page. Only valid pages have a ``series`` header, all their map ``holders``, the
    ``played`` subset of those, and the data they reference. Any validation failure invalidates the whole page.
    """
    return _parse(pages, F.col("fault"))


def parse_match_pages(pages: DataFrame) -> DataFrame:
    """Parse pages like ``validate_match_pages``, adding a row size check for jobs that build table rows.

    Thousands of unclosed cells can expand into a single row of many gigabytes. Such a page is rejected with the
    ``reason`` ``oversized`` instead of failing the job.
    """
    return _parse(pages, F.coalesce("fault", F.when(F.col("oversized"), OVERSIZED)))


def chosen_pages(parsed: DataFrame) -> DataFrame:
    """Deduplicate to one page per match, keeping the last valid fetch in the earliest batch that has one."""
    return keep_first(
        parsed.filter(F.isnull("reason")).drop("holders"),
        ["mid"],
        ["batch", F.bitwise_not("fetch_id")],
    )


def has_series_lines() -> Column:
    """Check whether a parsed page's series scoreboard has any lines; null if there is no series scoreboard."""
    return F.exists(
        _tables(F.col("series_block")), lambda table: table["rows"]["count"] > 0
    )


def n_match_rows() -> Column:
    """Return the number of rows that ``match_rows`` produces for a valid parsed page."""
    return F.array_size("played") + 1


def match_rows(parsed: DataFrame, *keep: str) -> DataFrame:
    """Explode each valid page into a series row and map rows: the ``keep`` columns, then those of ``match_details``.

    ``keep`` may include ``pos``, which is 0 for the series row and numbers the maps from 1.
    """
    is_map = F.col("pos") > 0
    exploded = parsed.select(
        "*", F.posexplode(_row_map_holders()).alias("pos", "holder")
    )
    exploded = exploded.withColumns(
        {
            "block": F.coalesce("holder.block", "series_block"),
            "scores": F.when(is_map, _holder_scores()).otherwise(
                F.struct("series.t1", "series.t2")
            ),
        }
    )
    row_cols = {
        "mid": F.col("mid"),
        "map": F.when(is_map, spelled(F.col(PAGE_TEXT), F.col("holder.map"))).otherwise(
            SERIES
        ),
        "t1": F.col("scores.t1"),
        "t2": F.col("scores.t2"),
        "sid": drop_last_chars(
            F.get("blocks", "holder.block")["id"], len(_BLOCK_SUFFIX)
        ),
        "stats": F.coalesce(_block_lines(), F.array()),
    }
    return exploded.select(
        *keep,
        *(
            row_cols.get(name, F.col(f"series.{name}")).alias(name)
            for name in DETAIL_COLUMNS
        ),
    )


def _select_fetch_columns(pages: DataFrame) -> DataFrame:
    return pages.select("fetch_id", "mid", "html")


def extract_series(pages: DataFrame) -> DataFrame:
    """Extract the series header of each valid page: teams, outcome, time, tournament, demo and veto."""
    return (
        validate_match_pages(_select_fetch_columns(pages))
        .filter(F.isnull("reason"))
        .select("fetch_id", "mid", "series.*")
    )


def extract_map_scores(pages: DataFrame) -> DataFrame:
    """Extract all maps from valid pages, including unplayed and forfeited ones. Oversized scores are null."""
    holder = F.col("holder")
    spell = partial(spelled, F.col(PAGE_TEXT))
    holders = validate_match_pages(_select_fetch_columns(pages)).select(
        "*", F.posexplode("holders").alias("pos", "holder")
    )
    map_scores = holders.withColumn(
        "scores", F.when(_score_bytes(holder) <= MAX_ROW_BYTES, _holder_scores())
    )
    results = F.coalesce(spell(holder["results"]), F.lit("")).alias("results")
    return map_scores.select(
        "fetch_id", "mid", "pos", spell(holder["map"]).alias("map"), "scores.*", results
    )


def extract_scoreboards(pages: DataFrame) -> DataFrame:
    """Extract all scoreboard lines from valid pages, keyed by block and position. Cell values remain strings."""
    keys = ["fetch_id", "mid", "block_id"]
    blocks = parse_match_pages(_select_fetch_columns(pages)).withColumn(
        "block", F.explode(_used_block_indices())
    )
    blocks = blocks.withColumn("block_id", F.get("blocks", "block")["id"])
    return blocks.select(
        *keys, F.posexplode(_block_lines()).alias("pos", "line")
    ).select(*keys, "pos", "line.*")


def extract_matches(pages: DataFrame) -> DataFrame:
    """Extract the series row and map rows of each valid page, keyed by ``fetch_id`` and ``pos``."""
    return match_rows(
        parse_match_pages(_select_fetch_columns(pages)), "fetch_id", "pos"
    )
