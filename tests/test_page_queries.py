"""Compare the page-based queries with a reference implementation that processes one page at a time."""

from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from matchlake.queries import crawl as crawl_queries
from matchlake.queries import maintenance, pages
from matchlake.sources.store import Store
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.made_up import listing_fetch, write_tables
from tests.support.markup import listing_page
from tests.support.plain_crawl import (
    KEYS,
    PAGE_SIZES,
    TABLES,
    ReferenceCrawl,
    epoch_to_date,
    group_rows,
    select_fields,
)

get_listing_key = itemgetter("kind", "batch", "listing_id")


@pytest.fixture
def crawl(data_dir) -> ReferenceCrawl:
    return ReferenceCrawl(data_dir)


def expected_rejected_pages(crawl: ReferenceCrawl, *extra_columns: str) -> list[dict]:
    rejected = [
        {"mid": None} | page
        for page in crawl.listing_pages + crawl.match_pages
        if page["reason"]
    ]
    return [
        select_fields(
            page, "kind", "fetch_id", "batch", "mid", "reason", *extra_columns
        )
        for page in rejected
    ]


def broken(crawl: ReferenceCrawl) -> list[dict]:
    return [
        select_fields(
            listing,
            "kind",
            "batch",
            "listing_id",
            "n_pages",
            "n_bad",
            "min_total",
            "max_total",
        )
        | {"reason": listing["state"].replace("waiting", "missing_page")}
        for listing in crawl.listings.values()
        if listing["state"] != "whole"
    ]


@pytest.mark.parametrize(
    ("query", "kind"),
    [(pages.extract_results, "results"), (pages.extract_tournaments, "tournaments")],
)
def test_extract_entries(spark, data_dir, crawl, query, kind):
    expected = [
        {"fetch_id": page["fetch_id"], "pos": pos} | entry
        for page in crawl.good(kind)
        for pos, entry in enumerate(page["entries"])
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_extract_pagination(spark, data_dir, crawl):
    columns = [
        "fetch_id",
        "kind",
        "batch",
        "listing_id",
        "page_offset",
        "numbers",
        "total",
    ]
    expected = [
        select_fields(page, *columns) | {"n_entries": len(page["entries"])}
        for kind in TABLES
        for page in crawl.good(kind)
    ]
    assert_same_rows(pages.extract_pagination(spark, data_dir), expected)


def test_extract_series(spark, data_dir, crawl):
    expected = [
        select_fields(page, "fetch_id", "mid") | page["header"]
        for page in crawl.good("match")
    ]
    assert_same_rows(pages.extract_series(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "part"),
    [(pages.extract_map_scores, "holders"), (pages.extract_matches, "rows")],
)
def test_extract_match_sections(spark, data_dir, crawl, query, part):
    expected = [
        select_fields(page, "fetch_id", "mid") | {"pos": pos} | row
        for page in crawl.good("match")
        for pos, row in enumerate(page[part])
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_extract_scoreboards(spark, data_dir, crawl):
    expected = [
        select_fields(page, "fetch_id", "mid")
        | {"block_id": block_id, "pos": pos}
        | stat_line
        for page in crawl.good("match")
        for block_id, stat_lines in page["blocks"].items()
        for pos, stat_line in enumerate(stat_lines)
    ]
    assert_same_rows(pages.extract_scoreboards(spark, data_dir), expected)


def test_rejected_pages_are_quarantined_with_their_html(spark, data_dir, crawl, store):
    assert_same_rows(
        pages.rejected_pages(spark, data_dir, store.root),
        expected_rejected_pages(crawl),
    )
    assert_same_rows(
        Store(spark, store.root).read("quarantine"),
        expected_rejected_pages(crawl, "html"),
    )


def test_listings_to_refetch(spark, data_dir, crawl):
    assert_same_rows(crawl_queries.listings_to_refetch(spark, data_dir), broken(crawl))


def test_stuck_matches(spark, data_dir, crawl):
    missing_ids = crawl.missing()
    sorted_pages = sorted(crawl.match_pages, key=itemgetter("batch", "fetch_id"))
    expected = [
        {
            "mid": mid,
            "n_fetches": len(fetches),
            "first_batch": fetches[0]["batch"],
            "last_batch": fetches[-1]["batch"],
            "last_reason": fetches[-1]["reason"],
        }
        for mid, fetches in group_rows(sorted_pages, "mid").items()
        if mid in missing_ids and all(page["reason"] for page in fetches)
    ]
    assert_same_rows(crawl_queries.stuck_matches(spark, data_dir), expected)


def expected_page_requests(listing: dict, total: int | None) -> list[dict]:
    path = {"results": "/results?", "tournaments": "/events/archive?"}[listing["kind"]]
    query_params = [
        ("startDate", listing["date_from"]),
        ("endDate", listing["date_to"]),
    ]
    query_params += [
        (param["name"], param["value"]) for param in listing["params"] or [] if param
    ]
    filters = "".join(
        f"&{name}={value}" for name, value in query_params if None not in (name, value)
    )
    return [
        {
            "listing_id": listing["listing_id"],
            "page_offset": offset,
            "url": f"https://arena.example{path}{f'offset={offset}' if offset else ''}{filters}",
        }
        for offset in {0, *range(0, total or 0, PAGE_SIZES[listing["kind"]])}
    ]


def test_listing_requests(spark, data_dir, crawl):
    first_pages = [
        page for kind in TABLES for page in crawl.good(kind) if page["page_offset"] == 0
    ]
    totals = {
        get_listing_key(page): page["total"]
        for page in sorted(first_pages, key=itemgetter("fetch_id"))
    }
    expected = []
    for listing in filter(lambda row: row["kind"] in TABLES, crawl.table("listings")):
        total = totals.get(get_listing_key(listing))
        expected += [
            request | {"total": total}
            for request in expected_page_requests(listing, total)
        ]
    assert_same_rows(crawl_queries.listing_requests(spark, data_dir), expected)


def test_refetch_requests(spark, data_dir, crawl):
    planned_listings = [
        row
        | expected_page_requests(row, 0)[0]
        | crawl.listings.get(
            get_listing_key(row), {"state": "unfetched", "max_total": None}
        )
        for row in crawl.table("listings")
        if row["kind"] in TABLES
    ]
    expected = [
        request
        | select_fields(row, "kind", "batch")
        | {"reason": row["state"].replace("waiting", "missing_page")}
        for url_group in group_rows(planned_listings, "url").values()
        for row in url_group
        if row["state"] != "whole"
        and not any(
            other["state"] == "whole" and other["batch"] > row["batch"]
            for other in url_group
        )
        for request in expected_page_requests(row, row["max_total"])
    ]
    assert_same_rows(crawl_queries.refetch_requests(spark, data_dir), expected)


def test_large_listing_spans_partitions_and_implausible_total_does_not_fail_job(
    spark, tmp_path, store
):
    totals = {1: 200_000_001, 2: 999_999_999_999, 3: 150, 4: 150, 5: 0, 6: 150}
    batches = {1: 2, 2: 2, 3: 2, 4: 1, 5: 2, 6: 2}
    input_dir = write_tables(
        tmp_path / "tables",
        listings=[
            {"listing_id": id, "kind": "results", "batch": batches[id]}
            for id in range(1, 6)
        ],
        listing_pages=[
            listing_fetch(id, listing_page([], total), batch=batches[id])
            for id, total in totals.items()
        ],
    )
    requests_df = crawl_queries.listing_requests(spark, input_dir).filter(
        "listing_id != 2"
    )
    tasks_df = requests_df.withColumn("task", F.spark_partition_id())
    distribution_df = tasks_df.groupBy("listing_id").agg(
        F.count("*"), F.max("page_offset"), F.count_distinct("task")
    )
    assert collect_sorted_tuples(distribution_df)[:2] == [
        (1, 2_000_001, 200_000_000, 4),
        (3, 2, 100, 1),
    ]

    refetch_df = crawl_queries.refetch_requests(spark, input_dir, out_dir=store.root)
    assert dict(collect_sorted_tuples(refetch_df.groupBy("listing_id").count())) == {
        1: 2_000_001,
        2: 1,
        3: 2,
    }
    unreachable_df = Store(spark, store.root).read("unreachable_listings")
    assert collect_sorted_tuples(unreachable_df, "listing_id", "obstacle") == [
        (2, "absurd_total"),
        (6, "no_address"),
    ]


def test_listing_with_offsets_above_int32_is_fully_requested_and_reported(
    spark, tmp_path, store
):
    totals = {1: 2_147_483_700, 2: 2_147_483_701, 3: 2**63 - 1}
    input_dir = write_tables(
        tmp_path / "tables",
        listings=[{"listing_id": id, "kind": "results", "batch": 1} for id in totals],
        listing_pages=[
            listing_fetch(id, listing_page([], total)) for id, total in totals.items()
        ],
    )
    requests_df = crawl_queries.listing_requests(
        spark, input_dir, out_dir=store.root
    ).filter("listing_id = 2")
    n_pages = 21_474_838
    assert collect_sorted_tuples(
        requests_df.agg(F.count("*"), F.sum("page_offset"))
    ) == [(n_pages, 50 * n_pages * (n_pages - 1))]
    assert collect_sorted_tuples(requests_df.filter("page_offset > 2147483647")) == [
        (2, 2_147_483_700, totals[2], "https://arena.example/results?offset=2147483700")
    ]
    reported_df = Store(spark, store.root).read("overlong_listings")
    assert collect_sorted_tuples(
        reported_df, "listing_id", "total", "last_offset", "reason"
    ) == [
        (2, totals[2], 2_147_483_700, "offset_too_large"),
        (3, totals[3], totals[3] - 7, "offset_too_large"),
    ]


def test_account_for_fetches(spark, data_dir, crawl):
    known_ids = {
        kind: {row[KEYS[name]] for row in crawl.table(name)}
        for kind, name in TABLES.items()
    }
    stored_ids = {row["mid"] for row in crawl.table("match_details")}
    expected = []

    def record_outcome(page: dict, rows_key: str, **skip_conditions: bool) -> bool:
        outcome = next(
            (
                name
                for name, is_met in {
                    "bad_page": page["reason"],
                    **skip_conditions,
                }.items()
                if is_met
            ),
            "applied",
        )
        n_rows = len(page[rows_key]) if outcome == "applied" else 0
        expected.append(
            select_fields(page, "kind", "fetch_id", "batch")
            | {"outcome": outcome, "n_rows": n_rows}
        )
        return outcome == "applied"

    for batch, batch_pages in sorted(
        group_rows(crawl.listing_pages + crawl.match_pages, "batch").items()
    ):
        pages_by_kind = group_rows(batch_pages, "kind")
        prior_ids = set(stored_ids)
        for kind, name in TABLES.items():
            listed_ids = {
                entry[KEYS[name]]
                for entry_batch, entry in crawl.entries(kind)
                if entry_batch == batch
            }
            if has_new_ids := not listed_ids <= known_ids[kind]:
                known_ids[kind] = (known_ids[kind] | listed_ids) - crawl.blocked(kind)
            for page in pages_by_kind.get(kind, []):
                is_complete = crawl.listings[get_listing_key(page)]["state"] == "whole"
                record_outcome(
                    page,
                    "entries",
                    broken_listing=not is_complete,
                    nothing_new=not has_new_ids,
                )
        for page in sorted(
            pages_by_kind.get("match", []), key=itemgetter("fetch_id"), reverse=True
        ):
            mid = page["mid"]
            is_unlisted = page["mid"] not in known_ids["results"]
            if record_outcome(
                page,
                "rows",
                already_stored=mid in prior_ids,
                not_listed=is_unlisted,
                superseded=mid in stored_ids,
            ):
                stored_ids.add(mid)
    assert_same_rows(maintenance.account_for_fetches(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (maintenance.refresh_results, "match_results"),
        (maintenance.refresh_tournaments, "tournaments"),
    ],
)
def test_refresh_single_table(spark, data_dir, crawl, query, table):
    tables, _ = crawl.refreshed()
    assert_same_rows(query(spark, data_dir), tables[table])


def test_refresh_all_tables(spark, data_dir, crawl, store):
    tables, log = crawl.refreshed()
    assert_same_rows(maintenance.refresh_all_tables(spark, data_dir, store.root), log)
    refreshed_store = Store(spark, store.root)
    for name, rows in tables.items():
        assert_same_rows(refreshed_store.read(name).drop("row_no"), rows)
    if log:
        assert_same_rows(
            refreshed_store.read("rejected_pages"), expected_rejected_pages(crawl)
        )
        assert_same_rows(refreshed_store.read("rejected_listings"), broken(crawl))


def test_refresh_matches(spark, data_dir, crawl):
    expected = crawl.table("match_details") + crawl.chosen_rows(crawl.missing())
    assert_same_rows(maintenance.refresh_matches(spark, data_dir), expected)


def test_resume_match_backfill(spark, data_dir, crawl):
    added = group_rows(crawl.chosen_rows(crawl.missing()), "mid")
    fetched = group_rows(crawl.match_pages, "mid")
    expected = [
        {
            "mid": mid,
            "status": (
                "stored"
                if mid in added
                else "failed" if mid in fetched else "unfetched"
            ),
            "n_rows": len(added.get(mid, [])),
            "n_lines": sum(len(row["stats"]) for row in added.get(mid, [])),
        }
        for mid in crawl.missing()
    ]
    assert_same_rows(maintenance.resume_match_backfill(spark, data_dir), expected)


def test_fill_missing_scoreboards(spark, data_dir, crawl, store):
    matches = group_rows(crawl.table("match_details"), "mid")
    ids_without_stats = {
        mid for mid, rows in matches.items() if not any(row["stats"] for row in rows)
    }
    for page in sorted(crawl.good("match"), key=itemgetter("batch", "fetch_id")):
        if page["mid"] in ids_without_stats and page["rows"][0]["stats"]:
            matches[page["mid"]] = [
                select_fields(page, "mid") | row for row in page["rows"]
            ]
    backfilled_df = maintenance.fill_missing_scoreboards(spark, data_dir, store.root)
    assert_same_rows(
        backfilled_df, [row for mid in ids_without_stats for row in matches[mid]]
    )
    assert_same_rows(
        Store(spark, store.root).read("match_details"),
        [row for rows in matches.values() for row in rows],
    )


def test_bootstrap_tables(spark, data_dir, crawl, store):
    entries_by_kind = {
        kind: [entry for _, entry in crawl.entries(kind)] for kind in TABLES
    }
    tables = {
        name: crawl.latest(kind, entries_by_kind[kind]) for kind, name in TABLES.items()
    }
    tables["match_details"] = crawl.chosen_rows(
        {row["matchid"] for row in tables["match_results"]}
    )
    timestamped_ids = [
        (name, row[KEYS[name]], row.get("timestamp", row.get("time")))
        for name, rows in tables.items()
        for row in rows
    ]
    rows_with_month = [
        {
            "table_name": name,
            "month": epoch_to_date(time).replace(day=1),
            "id": id,
            "time": time,
        }
        for name, id, time in timestamped_ids
    ]
    expected = [
        select_fields(rows[0], "table_name", "month")
        | {
            "n_rows": len(rows),
            "n_ids": len(group_rows(rows, "id")),
            "newest": max(row["time"] for row in rows),
        }
        for rows in group_rows(rows_with_month, "table_name", "month").values()
    ]
    assert_same_rows(
        maintenance.bootstrap_tables(spark, data_dir, store.root), expected
    )

    arrival_order = {
        entry["matchid"]: position
        for position, entry in enumerate(entries_by_kind["results"])
    }
    stored_rows = sorted(
        collect_dicts(Store(spark, store.root).read("match_results")),
        key=lambda row: arrival_order[row["matchid"]],
    )
    assert [row["row_no"] for row in stored_rows] == list(
        range(1, len(stored_rows) + 1)
    )


def test_preview_refresh(spark, data_dir, crawl):
    expected = []
    for kind, name in TABLES.items():
        current = {row[KEYS[name]]: row for row in crawl.table(name)}
        blocked_ids = crawl.blocked(kind)
        records = [
            {"id": entry[KEYS[name]], "batch": batch, "entry": entry}
            for batch, entry in crawl.entries(kind)
        ]
        for id, history in group_rows(records, "id").items():
            status = (
                "new"
                if id not in current
                else "same" if current[id] == history[-1]["entry"] else "changed"
            )
            summary = {"n_entries": len(history), "first_batch": history[0]["batch"]}
            expected.append(
                {
                    "kind": kind,
                    "id": id,
                    "status": "blocked" if id in blocked_ids else status,
                    **summary,
                }
            )
    assert_same_rows(maintenance.preview_refresh(spark, data_dir), expected)


def test_result_versions(spark, data_dir, crawl):
    ordered_entries = [
        (None, row) for row in crawl.table("match_results")
    ] + crawl.entries("results")
    records = [
        {"matchid": row["matchid"], "batch": batch, "row": row}
        for batch, row in ordered_entries
    ]
    expected = []
    for history in group_rows(records, "matchid").values():
        versions = [list(run) for _, run in groupby(history, itemgetter("row"))]
        expected += [
            run[0]["row"]
            | {
                "version": version,
                "from_batch": run[0]["batch"],
                "n_seen": len(run),
                "is_current": version == len(versions),
            }
            for version, run in enumerate(versions, 1)
        ]
    assert_same_rows(maintenance.result_versions(spark, data_dir), expected)


def test_late_results(spark, data_dir, crawl):
    stored_rows = crawl.table("match_results")
    entries = crawl.entries("results")
    known_ids = {row["matchid"] for row in stored_rows}
    expected = []
    timestamps = [row["timestamp"] for row in stored_rows]
    for batch, batch_entries in groupby(entries, itemgetter(0)):
        watermark = epoch_to_date(max(timestamps)) if timestamps else None
        for _, entry in batch_entries:
            played_on = epoch_to_date(entry["timestamp"])
            if (
                entry["matchid"] not in known_ids
                and watermark
                and played_on < watermark
            ):
                lateness = {
                    "played_on": played_on,
                    "window_start": watermark,
                    "days_late": (watermark - played_on).days,
                }
                expected.append(
                    {"matchid": entry["matchid"], "batch": batch, **lateness}
                )
            known_ids.add(entry["matchid"])
            timestamps.append(entry["timestamp"])
    assert_same_rows(maintenance.late_results(spark, data_dir), expected)
