"""Reference page parser built on the standard library's HTML parser, used to verify the Spark extraction."""

import re
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_CELLS = ("players", "kd", "plus-minus", "adr", "kast", "rating")


@dataclass(eq=False)
class Element:
    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    parent: "Element | None" = None
    previous: str | None = None
    last_child: str | None = None
    descendants: list["Element"] = field(default_factory=list)
    text: str = ""

    @property
    def classes(self) -> list[str]:
        return self.attributes.get("class", "").split()

    def fits(self, selector: str) -> bool:
        name, *classes = selector.split(".")
        return name in ("", self.name) and set(classes) <= set(self.classes)

    def is_inside(self, selector: str) -> bool:
        return self.parent is not None and (
            self.parent.fits(selector) or self.parent.is_inside(selector)
        )

    def all(
        self, selector: str, inside: str | None = None, after: str | None = None
    ) -> list["Element"]:
        return [
            element
            for element in self.descendants
            if element.fits(selector)
            and (not inside or element.is_inside(inside))
            and after in (None, element.previous)
        ]

    def one(self, selector: str, **filters: str) -> "Element":
        return self.all(selector, **filters)[0]

    def segment(self, attribute: str, index: int) -> str:
        return self.attributes[attribute].split("/")[index]

    def seconds(self, attribute: str) -> int:
        return _parse_int(self.attributes[attribute]) // 1000


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("")]

    def handle_starttag(self, tag, attrs):
        if tag in self.CDATA_CONTENT_ELEMENTS:
            return
        parent = self.open[-1]
        element = Element(
            tag,
            {name: value or "" for name, value in reversed(attrs)},
            parent,
            parent.last_child,
        )
        parent.last_child = tag
        for ancestor in self.open:
            ancestor.descendants.append(element)
        if tag not in _VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.name == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        for element in [] if self.cdata_elem else self.open:
            element.text += data


def parse_html(html: str) -> Element:
    """Parse HTML into an element tree, dropping any truncated tag at the end of the input."""
    builder = _TreeBuilder()
    builder.feed(html)
    if not re.match(r"</?[A-Za-z]|<[!?]", builder.rawdata):
        builder.close()
    return builder.open[0]


def _parse_int(text: str) -> int:
    if (
        not re.fullmatch("[+-]?[0-9]+", text.strip())
        or not -(2**63) <= int(text) < 2**63
    ):
        raise ValueError(text)
    return int(text)


def _parse_result(entry: Element) -> dict:
    logo = entry.one("img", inside="td.event")
    event_id = logo.segment("src", -1)[:-4]
    teams = {side: entry.one(f"div.line-align.team{side}") for side in (1, 2)}
    return {
        "matchid": entry.one("a").segment("href", 2),
        "timestamp": entry.seconds("data-zonedgrouping-entry-unix"),
        **{
            f"id{side}": team.one("img").segment("src", -1)
            for side, team in teams.items()
        },
        **{f"name{side}": team.text.strip() for side, team in teams.items()},
        "score": entry.one("td.result-score").text,
        "eventid": None if event_id == "noLogo" else event_id,
        "eventname": logo.attributes["title"],
        "extra": entry.one("td.star-cell").text.strip(),
    }


def _parse_tournament(entry: Element) -> dict:
    name, teams, prize, event_type = (cell.text.strip() for cell in entry.all("td")[:4])
    flag, location, _, _, start_date = entry.all("td")[4].all("span")[:5]
    return {
        "id": entry.segment("href", -2),
        "name": name,
        "teams": teams,
        "prize": -1 if prize == "Other" else _parse_int(re.sub("[$,]", "", prize)),
        "type": event_type,
        "flag": flag.one("img").attributes["title"],
        "loc": location.text.strip()[:-2],
        "timestamp": start_date.seconds("data-unix"),
    }


def _parse_listing_page(page: Element, kind: str) -> dict:
    numbers = [
        _parse_int(token)
        for token in page.one("div.pagination-top").text.strip().split(" ")[::2]
    ]
    selector, parse_entry = {
        "results": ("div.result-con", _parse_result),
        "tournaments": ("a.small-event", _parse_tournament),
    }[kind]
    return {
        "reason": None,
        "numbers": numbers,
        "total": numbers[-1],
        "entries": [*map(parse_entry, page.all(selector))],
    }


def _parse_stat_lines(table: Element) -> list[dict]:
    columns = [cell.classes[0] for cell in table.one("tr.header-row").all("td")]
    common_fields = {
        "sid": table.parent.attributes["id"][:-8],
        "tid": table.one("a.team", inside="tr.header-row").segment("href", -2),
    }

    def parse_stat_line(row: Element) -> dict:
        cells = {name: row.one(f".{name}").text.strip() for name in columns}
        return {
            **common_fields,
            "pid": row.one("a", inside="td.players").segment("href", -2),
            **{name.replace("-", "_"): cells.get(name) for name in _CELLS},
            "other": [
                {"name": name, "value": cells[name]}
                for name in columns
                if name not in _CELLS
            ],
        }

    return [*map(parse_stat_line, table.all("tr", after="tr"))]


def _first_text(
    element: Element, selector: str, default: str | None = None
) -> str | None:
    return next(
        (descendant.text.strip() for descendant in element.all(selector)), default
    )


def _parse_map_holder(holder: Element) -> dict:
    scores = [
        span
        for span in holder.all("span")
        if span.text and set(span.text).isdisjoint("():;")
    ]
    tokens = [f"{(span.classes or ['ot'])[0]}:{span.text}" for span in scores]
    encoded_scores = {f"t{side}": ";".join(tokens[side - 1 :: 2]) for side in (1, 2)}
    return {
        "map": _first_text(holder, ".mapname"),
        **encoded_scores,
        "results": _first_text(holder, "div.results", ""),
    }


def _parse_match_header(content: Element) -> dict:
    teams_box = content.one("div.teamsBox")
    teams = {side: teams_box.one(f"div.team{side}-gradient") for side in (1, 2)}
    outcomes = {side: team.one("div", after="a") for side, team in teams.items()}
    notes = [note.text.strip() for note in content.all("div.veto-box")] + [None, None]
    demo_ids = [
        link.segment("href", -1)
        for link in content.all("a.flexbox")[:1]
        if "href" in link.attributes
    ]
    advstats_flags = [
        bool(stats.all(".stats-detailed-stats")) or None
        for stats in content.all("div.matchstats")
    ]
    return {
        **{
            f"id{side}": team.one("a").segment("href", -2)
            for side, team in teams.items()
        },
        **{
            f"name{side}": team.one("a").one("img").attributes["alt"]
            for side, team in teams.items()
        },
        **{
            f"t{side}": f"{outcome.classes[0]}:{outcome.text}"
            for side, outcome in outcomes.items()
        },
        "time": teams_box.one("div.time").seconds("data-unix"),
        "eventid": teams_box.one("a", inside="div.event").segment("href", -2),
        "demoid": next(iter(demo_ids), None),
        "mapinfo": notes[0],
        "veto": notes[1],
        "advstats": next(iter(advstats_flags), False),
    }


def _parse_match_page(page: Element) -> dict:
    content = page.one("div.contentCol")
    if content.one("div").classes[:1] != ["match-page"]:
        return {"reason": "not_match_page"}
    header = _parse_match_header(content)
    holders = [*map(_parse_map_holder, content.all("div.mapholder"))]
    partial_rows, blocks = [{"map": "all", "sid": None}], {}
    if header["advstats"] is not False:
        if any(holder["map"] is None for holder in holders):
            raise LookupError("a map has no name")
        elements_by_id = {
            element.attributes.get("id"): element
            for element in reversed(content.descendants)
        }
        tabs = {
            tab.text.strip(): tab.attributes["id"]
            for tab in content.all("div.dynamic-map-name-full", inside=".matchstats")
        }
        partial_rows += [
            {
                "map": holder["map"],
                "t1": holder["t1"],
                "t2": holder["t2"],
                "sid": tabs[holder["map"]],
            }
            for holder in holders
            if holder["results"]
            and holder["map"] in tabs
            and f"{tabs[holder['map']]}-content" in elements_by_id
        ]
        for block_id in {f"{row['sid'] or 'all'}-content" for row in partial_rows}:
            team1_table, team2_table = elements_by_id[block_id].all("table")[:2]
            blocks[block_id] = _parse_stat_lines(team1_table) + _parse_stat_lines(
                team2_table
            )
    rows = [
        header | row | {"stats": blocks.get(f"{row['sid'] or 'all'}-content", [])}
        for row in partial_rows
    ]
    return {
        "reason": None,
        "header": header,
        "holders": holders,
        "blocks": blocks,
        "rows": rows,
    }


@cache
def read_page(kind: str, html: str | None) -> dict:
    """Parse a page and return its rejection ``reason``, plus the extracted fields if the reason is None."""
    if html is None:
        return {"reason": "download"}
    page = parse_html(html)
    if page.all("div.error-500"):
        return {"reason": "server_error"}
    try:
        return (
            _parse_match_page(page)
            if kind == "match"
            else _parse_listing_page(page, kind)
        )
    except (LookupError, ValueError):
        return {"reason": "malformed"}
