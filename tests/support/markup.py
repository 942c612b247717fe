"""HTML builders for the site's three page layouts. All markup and names are synthetic test data."""

from html import escape

ERROR_PAGE = '<html><body><div class="wide error-500">Sorry</div></body></html>'
UNRELATED_PAGE = (
    '<div class="contentCol"><div class="news match-page">Something else</div></div>'
)

_DECOY_MARKUP = """<!DOCTYPE html><html><head><meta charset=utf-8>
<script>var row = '<div class="result-con">'; if (1 < 2) fail("<div class='error-500'>");</script></head>
<body><!-- <div class="error-500"></div> <div class="pagination-top">0 - 0 of 0</div> -->
<a class="flexbox" href="/shop/7">Shop</a><br><div class="time" data-unix="0"></div>"""
_CELLS = ("players", "kd", "plus_minus", "adr", "kast", "rating")


def _render_page(page_class: str, body: str) -> str:
    return f'{_DECOY_MARKUP}<div class="contentCol"><div class="{page_class}">{body}</div></div></body></html>'


def render_result_entry(row: dict) -> str:
    teams = [
        f'<td><div class="team{side} line-align"><b>\n {escape(row[f"name{side}"])}&nbsp;</b>'
        f'<img src="https://img.example/logo/{row[f"id{side}"]}"/></div></td>'
        for side in (1, 2)
    ]
    return f"""<div data-zonedgrouping-entry-unix='{row["timestamp"]}999' class=result-con>
<a href="/matches/{row["matchid"]}/recap"><table><tr>{teams[0]}<td class="result-score">{row["score"]}</td>{teams[1]}
<td class="event"><img title="{escape(row["eventname"])}" src="/cup/{row["eventid"] or "noLogo"}.png"></td>
<TD CLASS="star-cell"> {row["extra"]} </TD></tr></table></a></div>"""


def render_tournament_entry(row: dict) -> str:
    prize = "Other" if row["prize"] == -1 else f"${row['prize']:,}"
    return f"""<a class="small-event" href="/events/{row["id"]}/overview"><table>
<tr><td><div>{escape(row["name"])}</div></td><td>{row["teams"]}</td><td> {prize} </td><td>{row["type"]}</td></tr>
<tr><td><span><img title="{row["flag"]}"><span>{row["loc"]} | </span></span>
<span><span><span data-unix="{row["timestamp"]}000">first day</span></span></span></td></tr></table></a>"""


def listing_page(entries: list[dict], total: int | None = None) -> str:
    """Render a results or tournaments listing page. ``total`` defaults to the number of entries on the page."""
    pagination = f"1 - {len(entries)} of {len(entries) if total is None else total}"
    rendered = [
        (
            render_result_entry(entry)
            if "matchid" in entry
            else render_tournament_entry(entry)
        )
        for entry in entries
    ]
    return _render_page(
        "listing-page",
        f'<div class="pagination-top"><span>\n{pagination} </span></div>{"".join(rendered)}',
    )


def _render_stats_table(team_id: str, stat_lines: list[dict]) -> str:
    """Render a team's stats table using the first stat line's columns. Data cells are in reverse header order."""
    cells = [
        {
            name.replace("_", "-"): line[name]
            for name in _CELLS[1:]
            if line[name] is not None
        }
        | {pair["name"]: pair["value"] for pair in line["other"]}
        for line in stat_lines
    ]
    columns = list(cells[0]) if cells else []
    header = "".join(f'<td class="{name} num">{name.upper()}</td>' for name in columns)
    rows = [
        "<tr>"
        + "".join(
            f'<td class="num {name}"> {values.get(name, "-")}</td>'
            for name in reversed(columns)
        )
        + f'<td class="players"><a href="/player/{line["pid"]}/bio">{escape(line["players"])}</a></td></tr>'
        for line, values in zip(stat_lines, cells)
    ]
    team_cell = (
        f'<td class="players"><a class="team" href="/team/{team_id}/home">Team</a></td>'
    )
    return f'<table><tbody><tr class="header-row">{team_cell}{header}</tr>\n{"".join(rows)}</tbody></table>'


def _render_stats_block(row: dict) -> str:
    tables = [
        _render_stats_table(
            team_id, [line for line in row["stats"] if line["tid"] == team_id]
        )
        for team_id in (row["id1"], row["id2"])
    ]
    return f'<div id="{row["sid"] or "all"}-content">{"".join(tables)}</div>'


def _render_map_holder(row: dict) -> str:
    def render_span(token: str) -> str:
        label, _, value = token.partition(":")
        return (
            f"<span>{value}</span>"
            if label == "ot"
            else f'<span class="{label} num">{value}</span>'
        )

    pairs = [
        f"{render_span(t1_token)}<span>:</span>{render_span(t2_token)}"
        for t1_token, t2_token in zip(row["t1"].split(";"), row["t2"].split(";"))
    ]
    results = (
        f'<div class="results"><span></span>{"<span>; </span>".join(pairs)}</div>'
        if row["t1"]
        else ""
    )
    return f'<div class="mapholder"><div class="mapname">\n {row["map"]} </div>{results}</div>'


def match_page(series: dict, maps: list[dict] = ()) -> str:
    """Render a match page from a series row and its map rows, with scoreboards if the series row has stats."""
    teams = []
    for side in (1, 2):
        label, _, score = series[f"t{side}"].partition(":")
        link = f'<a href="/team/{series[f"id{side}"]}/home"><img alt="{series[f"name{side}"]}"></a>'
        teams.append(
            f'<div class="team{side}-gradient">{link}\n<!-- score --><div class="{label} big">{score}</div></div>'
        )
    body = f"""<div class="boxed teamsBox">{teams[0]}<div class="time" data-unix="{series["time"]}500"></div>
<div class="event"><a href="/events/{series["eventid"]}/overview">Cup</a></div>{teams[1]}</div>"""
    if series["demoid"]:
        body += (
            f'<a href="/download/demo/{series["demoid"]}" class="left flexbox">Demo</a>'
        )
    body += "".join(
        f'<div class="veto-box">\n{escape(note)} </div>'
        for note in (series["mapinfo"], series["veto"])
        if note
    )
    body += "".join(map(_render_map_holder, maps))
    if series["stats"]:
        detailed_stats = (
            '<div class="stats-detailed-stats">More</div>' if series["advstats"] else ""
        )
        tabs = "".join(
            f'<div class="dynamic-map-name-full" id="{row["sid"]}"> {row["map"]}</div>'
            for row in maps
        )
        body += f'<div class="matchstats">{detailed_stats}{tabs}{"".join(map(_render_stats_block, [series, *maps]))}</div>'
    return _render_page("match-page wide", body)
