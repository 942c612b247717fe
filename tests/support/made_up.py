"""Synthetic test data: row factories with valid defaults, and full tables of deliberately dirty data."""

import re
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from matchlake.schemas import SCHEMAS
from tests.support.markup import ERROR_PAGE, UNRELATED_PAGE, listing_page, match_page

NEW_YEAR_EPOCH_SECONDS = 1_483_228_800
SECONDS_PER_DAY = 86_400
CRAWL_START = datetime(2018, 1, 22, 6, tzinfo=UTC)

_TEAMS = {"id1": "1", "name1": "Alpha", "id2": "2", "name2": "Bravo"}


def line(pid: str | None = "11", tid: str | None = "1", **changes) -> dict:
    cells = {
        "players": "Sam Lee\nace",
        "kd": "21-14",
        "plus_minus": "+7",
        "adr": "88.5",
        "kast": "73.1%",
    }
    return {
        "sid": "all",
        "tid": tid,
        "pid": pid,
        **cells,
        "rating": "1.25",
        "other": [],
        **changes,
    }


def detail(mid: str = "100", map: str = "all", **changes) -> dict:
    match_fields = {
        "t1": "won:2",
        "t2": "lost:1",
        "time": NEW_YEAR_EPOCH_SECONDS + SECONDS_PER_DAY,
        "eventid": "10",
    }
    null_fields = dict.fromkeys(["demoid", "mapinfo", "veto", "advstats", "sid"])
    return {
        "mid": mid,
        "map": map,
        **_TEAMS,
        **match_fields,
        **null_fields,
        "stats": [],
        **changes,
    }


def result(matchid: str = "100", **changes) -> dict:
    event = {"eventid": "10", "eventname": "Spring Cup", "extra": "bo3"}
    return {
        "row_no": 0,
        "matchid": matchid,
        "timestamp": NEW_YEAR_EPOCH_SECONDS + SECONDS_PER_DAY,
        **_TEAMS,
        "score": "2 - 1",
        **event,
        **changes,
    }


def tournament(id: str = "10", **changes) -> dict:
    event = {
        "type": "Intl. LAN",
        "flag": "Myrkelia",
        "loc": "Krapri",
        "timestamp": NEW_YEAR_EPOCH_SECONDS,
    }
    return {
        "row_no": 0,
        "id": id,
        "name": "Spring Cup",
        "teams": "16+",
        "prize": 250_000,
        **event,
        **changes,
    }


def listing_fetch(fetch_id: int, html: str | None, **changes) -> dict:
    page_metadata = {
        "kind": "results",
        "batch": 1,
        "listing_id": fetch_id,
        "page_offset": 0,
    }
    return {
        "fetch_id": fetch_id,
        **page_metadata,
        "fetched_at": CRAWL_START,
        "html": html,
        **changes,
    }


def match_fetch(fetch_id: int, html: str | None, **changes) -> dict:
    return {
        "fetch_id": fetch_id,
        "mid": "100",
        "batch": 1,
        "fetched_at": CRAWL_START,
        "html": html,
        **changes,
    }


def make_split_batch() -> tuple[dict[str, list[dict]], ...]:
    """Return the pages for three matches as one batch split into two deliveries.

    One listing spans both deliveries, and one match page arrives before its listing is complete.
    """

    def make_listing_fetch(
        fetch_id: int, total: int, extras: dict[str, str], **overrides: int
    ) -> dict:
        entries = [result(matchid, extra=extra) for matchid, extra in extras.items()]
        return listing_fetch(fetch_id, listing_page(entries, total), **overrides)

    pages = [match_fetch(int(mid), match_page(detail()), mid=mid) for mid in "123"]
    second_page = make_listing_fetch(
        3, 101, {"1": "A", "3": "c"}, listing_id=2, page_offset=100
    )
    return (
        {
            "listing_pages": [
                make_listing_fetch(1, 1, {"1": "a"}),
                make_listing_fetch(2, 101, {"2": "b"}),
            ],
            "match_pages": pages[:2],
        },
        {"listing_pages": [second_page], "match_pages": pages[2:]},
    )


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from the rows using the table's declared schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write every declared table as Parquet and return the directory path. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _DirtyDataGenerator(Random):
    """Generates random rows with low-cardinality keys so that duplicates, ties and edge cases are frequent."""

    TEAMS = ["5752"] * 5 + ["6137"] * 3 + ["7", "7.svg", "9999", "10000", "31", "32"]
    NAMES = [
        "Ørvexa",
        "Quill",
        "quill",
        "Red Fox",
        "RedFOX",
        "Fox\n",
        "A&B<5>",
        "𝔵eno",
        "影",
    ]
    MAPS = ["Saltworks", "Saltworks", "Belfry", "Cañadón", "Old Weir"]
    EVENTS = ["412", "412", "10", "11", "12", "13", "unknown"]

    def rarely(self, default, *alternatives, odds: float = 0.12):
        return self.choice(alternatives) if self.random() < odds else default

    def time(self) -> int:
        return (
            NEW_YEAR_EPOCH_SECONDS
            + SECONDS_PER_DAY
            * self.choice([-45, 0, 3, 6, 7, 40, 90, 96, 273, 300, 333])
            + self.choice([0, 0, 1, -1, 4000])
        )

    def teams(self) -> dict:
        return {
            f"{field}{side}": self.choice(pool)
            for side in (1, 2)
            for field, pool in (("id", self.TEAMS), ("name", self.NAMES))
        }

    def figure(self, value: str) -> str | None:
        return self.rarely(
            value,
            None,
            "",
            "-",
            "NaN",
            "1e2",
            "7d",
            f"\xa0{value}\n",
            "+3.",
            ".5",
            "٣",
            "1.2.3",
            "2147483648",
        )

    def line(self, team_id: str, slot: int, printable: bool) -> dict | None:
        kills = self.randrange(30)
        deaths = self.randrange(25)
        clean = line(
            str(100 + self.TEAMS.index(team_id) + self.rarely(slot, 7, 9)),
            team_id,
            players=f"Pat {slot}\n{self.rarely(f'nick{slot}', 'ace', 'ace ', 'Ace')}",
            kd=f"{kills}-{deaths}",
            plus_minus=f"{self.rarely(kills - deaths, 0):+}",
            adr=f"{kills * 4 + self.random() * 9:.1f}",
            kast=f"{self.uniform(40, 90):.1f}%",
            rating=self.choice(["0.70", "1.10", "1.20", "1.30", "0.9"]),
            other=self.rarely(
                [], [{"name": "hs", "value": "4"}, {"name": "fk", "value": ""}]
            ),
        )
        if printable:
            return clean | {"adr": self.rarely(clean["adr"], None)}
        dirty_pairs = [
            ("b", "1"),
            (None, "2"),
            ("kd", "3"),
            ("a", "4"),
            ("b", "5"),
            ("a", None),
            ("plus-minus", "6"),
        ]
        dirty = {
            "pid": self.rarely(clean["pid"], None, odds=0.04),
            "tid": self.rarely(team_id, None, "31", odds=0.05),
            "players": self.rarely(clean["players"], None, "solo", "a\nb\nc", "x\n"),
            "kd": self.rarely(clean["kd"], None, "-", "5", "-3-4", "7.0- 2-1"),
            "other": self.rarely(
                clean["other"],
                None,
                [{"name": name, "value": value} for name, value in dirty_pairs]
                + [None],
            ),
            **{name: self.figure(clean[name]) for name in ("plus_minus", "rating")},
            **{
                name: self.rarely(clean[name], None, "-", "NaN", " 50")
                for name in ("adr", "kast")
            },
        }
        return self.rarely(clean | dirty, None, odds=0.02)

    def packed(self, outcome: str, is_map: bool) -> str:
        half_scores = [self.randrange(10), self.randrange(10)]
        first_side, second_side = self.sample(["ct", "t"], 2)
        valid_score = (
            f"{outcome}:{sum(half_scores)};{first_side}:{half_scores[0]};{second_side}:{half_scores[1]}"
            if is_map
            else f"{outcome}:{self.randrange(3)}"
        )
        edge_cases = [
            "",
            outcome,
            ":3",
            "Won:1",
            f"{valid_score};ot:3;ot:4",
            f"{valid_score};ct",
            f"{valid_score};",
            f"{outcome}:-;half:2;t:1.:9",
            "t:4;act:1",
        ]
        return self.rarely(valid_score, *edge_cases, odds=0.2)

    def veto(self, teams: dict) -> str | None:
        steps = [
            " ".join(
                [
                    self.rarely(f"{position}.", "x.", "1.5", ""),
                    self.rarely(teams[f"name{1 + position % 2}"], "Nobody"),
                    self.rarely(
                        self.choice(["removed", "removed", "picked"]), "Picked", "left"
                    ),
                    self.rarely(self.choice(self.MAPS), "", "Belfry\r", odds=0.04),
                ]
            )
            for position in range(1, 6)
        ]
        return self.rarely("\n".join([*steps, "6. Belfry remains"]), None, "")

    def match(self, mid: str, printable: bool = False) -> list[dict]:
        """Generate a series row and its map rows. ``printable`` limits stat lines to values a page can render."""
        teams = self.teams()
        common_fields = {
            **teams,
            "time": self.time(),
            "eventid": self.choice(self.EVENTS),
            "demoid": self.choice([None, f"d {mid}"]),
            "mapinfo": self.rarely("Best of 3", None),
            "veto": self.veto(teams),
            "advstats": self.choice([True, False, None]),
        }
        team_size = self.rarely(5, 0, 0, 4, odds=0.25)
        rows = []
        for index, map_name in enumerate(
            ["all", *self.choices(self.MAPS, k=self.randrange(4))]
        ):
            outcomes = self.rarely(
                self.sample(["won", "lost"], 2), ["tie", "tie"], ["won", "won"]
            )
            t1, t2 = (self.packed(outcome, index > 0) for outcome in outcomes)
            stats = [
                self.line(teams[side], slot, printable)
                for side in ("id1", "id2")
                for slot in range(team_size)
            ]
            rows.append(
                detail(
                    mid,
                    map_name,
                    **common_fields,
                    t1=t1,
                    t2=t2,
                    sid=f"{mid}{index}" if index else None,
                    stats=stats,
                )
            )
        return rows

    def result(self, matchid: str, row_no: int = 0) -> dict:
        return result(
            matchid,
            row_no=row_no,
            timestamp=self.time(),
            **self.teams(),
            score=self.rarely(
                f"{self.randrange(3)} - {self.randrange(3)}", "\n 16 - 8 ", "-", "w/o"
            ),
            eventid=self.rarely(self.choice(self.EVENTS), None),
            eventname='The "Night" Cup',
        )

    def tournament(self, id: str, row_no: int = 0) -> dict:
        return tournament(
            id,
            row_no=row_no,
            prize=self.choice([-1, 0, 10_000, 50_000, 500_001]),
            type=(
                "Online"
                if id == "412"
                else self.choice(["online", "Intl. LAN", "Major", "Reg. LAN"])
            ),
            flag=self.choice(["Myrkelia", "Celnovia"]),
            timestamp=self.time(),
        )

    def spoilt(self, html: str, odds: float) -> str | None:
        """With probability ``odds``, simulate a failed fetch, truncate the HTML or drop an attribute."""
        attribute = self.choice(list(re.finditer(r' [a-z-]+="[^"]*"', html)))
        without_attr = html[: attribute.start()] + html[attribute.end() :]
        truncated = html[: self.randrange(len(html))]
        return self.rarely(
            html,
            None,
            "",
            ERROR_PAGE,
            UNRELATED_PAGE,
            truncated,
            truncated,
            without_attr,
            without_attr,
            without_attr,
            odds=odds,
        )

    def fetched(self, batch: int) -> dict:
        delay = timedelta(
            hours=self.choice([0, 0, 5, 12, 13]),
            microseconds=self.choice([0, 0, 1, 1999, 600_000_000]),
        )
        return {
            "batch": batch,
            "fetched_at": CRAWL_START + timedelta(days=batch) + delay,
        }

    def listing(
        self, kind: str, batch: int, listing_id: int, pool: list[dict]
    ) -> list[dict]:
        page_size = 100 if kind == "results" else 50
        total = self.choice([0, 3, page_size, page_size + 1, 2 * page_size + 1])
        offsets = list(range(0, max(total, 1), page_size))
        offsets = self.rarely(
            offsets,
            offsets[1:],
            offsets[:-1],
            [*offsets, 0],
            [*offsets, 7, 10 * page_size],
            odds=0.3,
        )
        pages = [
            listing_page(
                self.choices(pool, k=self.randrange(6)),
                self.rarely(total, total + 1, odds=0.05),
            )
            for _ in offsets
        ]
        listing_fields = {"kind": kind, "listing_id": listing_id}
        return [
            listing_fetch(
                0,
                self.spoilt(html, 0.15),
                **listing_fields,
                page_offset=offset,
                **self.fetched(batch),
            )
            for offset, html in zip(offsets, pages)
        ]

    def with_fetch_ids(self, pages: list[dict]) -> list[dict]:
        return [
            page | {"fetch_id": fetch_id}
            for page, fetch_id in zip(pages, self.sample(range(1000), len(pages)))
        ]


def generate_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate small, dirty versions of all tables.

    The second crawl batch lists no new keys, and the last batch contains only match pages.
    """
    generator = _DirtyDataGenerator(seed)
    details = [
        row
        for mid in generator.choices(range(90, 190), k=130)
        for row in generator.match(str(mid))
    ]
    details += generator.sample(details, 20)
    results = [
        generator.result(str(generator.randrange(100, 215)), row_no)
        for row_no in generator.sample(range(500), 150)
    ]
    results.append(result("99", row_no=500, id1="island", id2="island"))
    tournaments = [
        generator.tournament(
            generator.choice(["412", "10", "11", "12", "13", "14"]), row_no
        )
        for row_no in range(12)
    ]
    tournaments.append(tournament("11", row_no=-1, type="Online"))

    listing_pages, listings = [], []
    for batch in (1, 2, 4):
        for kind, existing_rows, key, make_row in (
            ("results", results, "matchid", generator.result),
            ("tournaments", tournaments, "id", generator.tournament),
        ):
            pool = existing_rows[1:7] + [
                make_row(row[key]) for row in existing_rows[1:7]
            ]
            pool = [row for row in pool if row[key] != existing_rows[0][key]]
            if batch != 2:
                pool += [
                    existing_rows[0],
                    *(make_row(str(generator.randrange(215, 230))) for _ in range(12)),
                ]
            for listing_id in range(len(listings), len(listings) + 8):
                params = [
                    {"name": "team", "value": "a b"},
                    {"name": None, "value": "1"},
                    None,
                    {"name": "map", "value": ""},
                ]
                dates = {
                    name: generator.choice([None, date(2017, 3, 1)])
                    for name in ("date_from", "date_to")
                }
                listings.append(
                    {
                        "listing_id": listing_id,
                        "kind": kind,
                        "batch": batch,
                        **dates,
                        "params": generator.choice([None, [], params]),
                    }
                )
                listing_pages += generator.listing(kind, batch, listing_id, pool)
    listings.append({"listing_id": 99, "kind": "news", "batch": 1})
    listing_pages.append(listing_fetch(0, None, kind="news", listing_id=99))

    match_pages = []
    mids_without_stats = [row["mid"] for row in details if not row["stats"]]
    for mid in generator.choices(
        [*map(str, range(185, 232)), *mids_without_stats], k=140
    ):
        series, *maps = generator.match(mid, printable=True)
        match_pages.append(
            match_fetch(
                0,
                generator.spoilt(match_page(series, maps), 0.35),
                mid=mid,
                **generator.fetched(generator.choice([1, 2, 4, 5])),
            )
        )

    blocked_ids = [(results[0]["matchid"], "results")] * 2 + [
        ("216", "results"),
        ("217", "tournaments"),
        (tournaments[0]["id"], "tournaments"),
    ]
    start_dates = [
        date(2016, 1, 1),
        date(2017, 1, 1),
        date(2017, 1, 4),
        date(2017, 4, 1),
        date(2017, 10, 28),
        date(2019, 1, 1),
    ]
    requests = [
        (
            generator.choice([*generator.TEAMS, "nobody"]),
            generator.choice(generator.TEAMS),
            generator.choice(start_dates),
        )
        for _ in range(60)
    ]
    return {
        "match_details": details,
        "match_results": results,
        "tournaments": tournaments,
        "blocked_ids": [{"id": id, "kind": kind} for id, kind in blocked_ids],
        "matchups": [
            dict(zip(SCHEMAS["matchups"].fieldNames(), (index, *request)))
            for index, request in enumerate(requests)
        ],
        "listings": listings,
        "listing_pages": generator.with_fetch_ids(listing_pages),
        "match_pages": generator.with_fetch_ids(match_pages),
    }
