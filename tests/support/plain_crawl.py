"""Pure-Python reference implementation of crawl processing and the resulting table updates."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime
from operator import itemgetter

from matchlake.schemas import SCHEMAS
from tests.support.compare import stored
from tests.support.plain_pages import read_page

PAGE_SIZES = {"results": 100, "tournaments": 50}
TABLES = {"results": "match_results", "tournaments": "tournaments"}
KEYS = {"match_results": "matchid", "tournaments": "id", "match_details": "mid"}


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def group_rows(rows: Iterable[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return dict(groups)


def epoch_to_date(seconds: int) -> date:
    return datetime.fromtimestamp(seconds, UTC).date()


class ReferenceCrawl:
    """Parses the crawled pages in a data directory sequentially, keeping listing pages in arrival order."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        sorted_pages = sorted(
            stored(data_dir, "listing_pages"),
            key=itemgetter("batch", "listing_id", "page_offset", "fetch_id"),
        )
        self.listing_pages = [
            page | read_page(page["kind"], page["html"])
            for page in sorted_pages
            if page["kind"] in TABLES
        ]
        self.match_pages = [
            page | read_page("match", page["html"]) | {"kind": "match"}
            for page in stored(data_dir, "match_pages")
        ]
        self.listings = {
            key: self._judge(pages)
            for key, pages in group_rows(
                self.listing_pages, "kind", "batch", "listing_id"
            ).items()
        }

    @staticmethod
    def _judge(pages: list[dict]) -> dict:
        valid_pages = [page for page in pages if not page["reason"]]
        totals = {page["total"] for page in valid_pages}
        expected_offsets = {
            0,
            *range(0, max(totals, default=0), PAGE_SIZES[pages[0]["kind"]]),
        }
        received_offsets = expected_offsets & {
            page["page_offset"] for page in valid_pages
        }
        state_conditions = {
            "bad_page": len(valid_pages) < len(pages),
            "total_changed": len(totals) > 1,
            "waiting": received_offsets != expected_offsets,
        }
        return select_fields(pages[0], "kind", "batch", "listing_id") | {
            "state": next(
                (state for state, applies in state_conditions.items() if applies),
                "whole",
            ),
            "n_pages": len(pages),
            "n_bad": len(pages) - len(valid_pages),
            "min_total": min(totals, default=None),
            "max_total": max(totals, default=None),
            "n_expected": len(expected_offsets),
            "n_received": len(received_offsets),
        }

    def good(self, kind: str) -> list[dict]:
        return [
            page
            for page in self.listing_pages + self.match_pages
            if page["kind"] == kind and not page["reason"]
        ]

    def entries(self, kind: str) -> list[tuple[int, dict]]:
        """Return ``(batch, entry)`` pairs from complete listings, in arrival order."""
        complete_listing_pages = [
            page
            for page in self.good(kind)
            if self.listings[kind, page["batch"], page["listing_id"]]["state"]
            == "whole"
        ]
        return [
            (page["batch"], entry)
            for page in complete_listing_pages
            for entry in page["entries"]
        ]

    def table(self, name: str) -> list[dict]:
        """Return a table's rows in stored order, dropping ``row_no``."""
        rows = sorted(stored(self.data_dir, name), key=lambda row: row.get("row_no", 0))
        return [
            {column: value for column, value in row.items() if column != "row_no"}
            for row in rows
        ]

    def blocked(self, kind: str) -> set[str]:
        return {row["id"] for row in self.table("blocked_ids") if row["kind"] == kind}

    def latest(self, kind: str, rows: Iterable[dict]) -> list[dict]:
        """Deduplicate by key, keeping the last row and excluding blocked IDs."""
        blocked_ids = self.blocked(kind)
        return [
            versions[-1]
            for key, versions in group_rows(rows, KEYS[TABLES[kind]]).items()
            if key not in blocked_ids
        ]

    def missing(self) -> set[str]:
        return {row["matchid"] for row in self.table("match_results")} - {
            row["mid"] for row in self.table("match_details")
        }

    def chosen_rows(
        self, mids: set[str], *page_fields: str, batch: int | None = None
    ) -> list[dict]:
        """Return the detail rows from one valid page per match, optionally restricted to a single batch.

        The page from the earliest batch is selected, with ties broken by the highest ``fetch_id``.
        """
        candidate_pages = [
            page
            for page in self.good("match")
            if page["mid"] in mids and batch in (None, page["batch"])
        ]
        selected_pages = [
            min(pages, key=lambda page: (page["batch"], -page["fetch_id"]))
            for pages in group_rows(candidate_pages, "mid").values()
        ]
        return [
            select_fields(page, "mid", *page_fields) | row
            for page in selected_pages
            for row in page["rows"]
        ]

    def merged(
        self, get_delivery_index: Callable[[dict], int]
    ) -> tuple[list[dict], list[tuple]]:
        """Upsert complete listings into the results and tournaments tables in delivery order.

        Return the rows of both tables and the new row count of each applied update.
        """
        rows, log = [], []
        for kind, name in TABLES.items():
            key, updates = KEYS[name], defaultdict(list)
            for page_index, page in enumerate(self.good(kind)):
                if (
                    self.listings[kind, page["batch"], page["listing_id"]]["state"]
                    == "whole"
                ):
                    versions = [
                        (page_index, pos, page["fetch_id"], entry)
                        for pos, entry in enumerate(page["entries"])
                    ]
                    updates[get_delivery_index(page), page["batch"]] += versions
            table = {row[key]: (-1, 0, None, row) for row in self.table(name)}
            for (_, batch), versions in sorted(updates.items()):
                if new_row_count := sum(
                    entry[key] not in table for *_, entry in versions
                ):
                    sorted_versions = sorted(
                        [*table.values(), *versions], key=itemgetter(0, 1)
                    )
                    blocked_ids = self.blocked(kind)
                    table = {
                        version[-1][key]: version
                        for version in sorted_versions
                        if version[-1][key] not in blocked_ids
                    }
                    log.append((name, batch, new_row_count))
            rows += [
                row | {"kind": kind, "id": id, "fetch_id": fetch_id}
                for id, (*_, fetch_id, row) in table.items()
            ]
        columns = {
            column for name in TABLES.values() for column in SCHEMAS[name].names
        } - {"row_no", "matchid"}
        aligned_rows = [
            {column: row.get(column) for column in (*columns, "kind", "fetch_id")}
            for row in rows
        ]
        return aligned_rows, sorted(log, key=repr)

    def refreshed(self) -> tuple[dict[str, list[dict]], list[dict]]:
        """Apply all batches in order and return the three updated tables and the per-batch update log."""
        tables = {name: self.table(name) for name in KEYS}
        log = []

        def get_keys(name: str) -> set[str]:
            return {row[KEYS[name]] for row in tables[name]}

        for batch in sorted(
            {page["batch"] for page in self.listing_pages + self.match_pages}
        ):
            new_rows = {}
            for kind, name in TABLES.items():
                updates, existing_keys = [
                    entry
                    for entry_batch, entry in self.entries(kind)
                    if entry_batch == batch
                ], get_keys(name)
                new_rows[name] = [
                    entry for entry in updates if entry[KEYS[name]] not in existing_keys
                ]
                if new_rows[name]:
                    tables[name] = self.latest(kind, tables[name] + updates)
            new_rows["match_details"] = self.chosen_rows(
                get_keys("match_results") - get_keys("match_details"), batch=batch
            )
            tables["match_details"] += new_rows["match_details"]
            log += [
                {
                    "batch": batch,
                    "table_name": name,
                    "new_rows": len(new_rows[name]),
                    "n_rows": len(rows),
                    "n_ids": len(get_keys(name)),
                }
                for name, rows in tables.items()
            ]
        return tables, log
