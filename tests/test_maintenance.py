"""Tests for interrupted, repeated and no-op updates. All pages and corrupted files are synthetic."""

import gzip
import json
from datetime import date
from pathlib import Path
from posixpath import basename

import pytest

from matchlake.extraction.matches import chosen_pages
from matchlake.plans import backfill
from matchlake.plans.bootstrap import backfill_from_archive, bootstrap, import_records
from matchlake.plans.publish import publish_flat_tables
from matchlake.plans.refresh import refresh_all, refresh_list, run_log
from matchlake.plans.updates import DetailsUpdate
from matchlake.sources.archive import read_archive, write_archive
from matchlake.sources.records import write_records
from matchlake.sources.store import Store
from matchlake.website import RESULTS
from tests.support.compare import (
    assert_same_rows,
    get_file_mtimes,
    collect_sorted_tuples,
)
from tests.support.made_up import (
    SECONDS_PER_DAY,
    NEW_YEAR_EPOCH_SECONDS,
    make_split_batch,
    detail,
    make_df,
    line,
    listing_fetch,
    match_fetch,
    result,
    write_tables,
)
from tests.support.markup import ERROR_PAGE, listing_page, match_page

VALID_PAGE = match_page(
    detail(stats=[line()]), [detail(map="Belfry", sid="700", stats=[line()])]
)


@pytest.fixture
def store_of(spark, tmp_path):
    """Return a factory that creates a store seeded with the given tables, including page tables."""
    return lambda **tables: Store(spark, write_tables(tmp_path / "tables", **tables))


def batches(*batch_specs: str) -> list[dict]:
    """Build one complete listing per batch; ``"2:B 3:c"`` lists matches 2 and 3 with ``extra`` values B and c."""
    batch_entries = [
        [result(entry[0], extra=entry[2]) for entry in spec.split()]
        for spec in batch_specs
    ]
    return [
        listing_fetch(batch, listing_page(entries), batch=batch)
        for batch, entries in enumerate(batch_entries, 1)
    ]


def run_full_refresh(store: Store) -> Store:
    refresh_all(
        store.spark,
        f"{store.root}/listing_pages.parquet",
        f"{store.root}/match_pages.parquet",
        store.root,
    )
    return Store(store.spark, store.root)


@pytest.mark.parametrize(
    ("updates", "new_rows", "expected"),
    [
        pytest.param(["2:B 3:c 3:C"], [2], "1:A 2:B 3:C", id="the last row wins"),
        pytest.param(
            ["2:B 8:Y"], [0], "1:a 8:y 1:A 2:b", id="corrections alone change nothing"
        ),
        pytest.param(
            ["9:z", "2:B 9:z"], [1, 1], "1:A 2:B", id="a blocked key is always new"
        ),
        pytest.param(
            ["8:Y", "3:c", "3:C", "1:x 8:Y"],
            [0, 1, 0, 1],
            "2:b 3:c 1:x",
            id="a purged key is new again",
        ),
    ],
)
def test_only_batches_with_new_keys_update_results(
    store_of, updates, new_rows, expected
):
    existing_rows = [
        result(entry[0], extra=entry[2], row_no=row_no)
        for row_no, entry in enumerate("1:a 8:y 1:A 2:b".split())
    ]
    blocked_ids = [{"id": blocked_id, "kind": "results"} for blocked_id in "89"] + [
        {"id": "2", "kind": "tournaments"}
    ]
    store = store_of(
        match_results=existing_rows,
        listing_pages=batches(*updates),
        blocked_ids=blocked_ids,
    )
    refresh_list(store, RESULTS, store.read("listing_pages"), store.read("blocked_ids"))
    assert (
        " ".join(
            f"{row.matchid}:{row.extra}"
            for row in store.read("match_results").sort("row_no").collect()
        )
        == expected
    )
    assert collect_sorted_tuples(run_log(store), "batch", "new_rows") == list(
        enumerate(new_rows, 1)
    )
    written_dirs = {
        file.parent.name for file in Path(store.root).glob("match_results/**/*.parquet")
    }
    assert set(map(basename, store.folders("match_results"))) == (
        written_dirs or {"match_results.parquet"}
    )
    assert len(
        written_dirs
        - {f"batch={batch}" for batch, new_count in enumerate(new_rows, 1) if new_count}
    ) == any(new_rows)


def test_table_without_duplicates_is_not_rewritten(store_of):
    store = store_of(
        match_results=[result("1"), result("2", row_no=1)],
        listing_pages=batches("2:B 3:c", "3:C 4:d"),
    )
    store = run_full_refresh(store)
    assert list(map(basename, store.folders("match_results"))) == [
        "match_results.parquet",
        "batch=1",
        "batch=2",
    ]
    assert store.read("match_results").sort("matchid").toArrow()[
        "extra"
    ].to_pylist() == ["bo3", "B", "C", "d"]


def test_split_batch_is_fully_applied(store_of):
    first_part, second_part = make_split_batch()
    run_full_refresh(store_of(**first_part))
    store = run_full_refresh(
        store_of(**{name: first_part[name] + second_part[name] for name in first_part})
    )
    assert dict(
        collect_sorted_tuples(store.read("match_results"), "matchid", "extra")
    ) == {"1": "A", "2": "b", "3": "c"}
    assert collect_sorted_tuples(store.read("match_details"), "mid") == [
        ("1",),
        ("2",),
        ("3",),
    ]
    assert (
        store.read("rejected_listings").isEmpty()
        and store.read("rejected_pages").isEmpty()
    )
    assert collect_sorted_tuples(
        run_log(store).filter("table_name = 'match_results'")
    ) == [(1, "match_results", 3, 3, 3)]
    assert run_full_refresh(store).version == store.version


def test_corrections_apply_when_earlier_part_of_batch_had_new_key(store_of):
    (initial_fetch,), correction = batches("1:a"), listing_fetch(
        2, listing_page([result("1", extra="A")])
    )
    run_full_refresh(store_of(listing_pages=[initial_fetch]))
    store = run_full_refresh(store_of(listing_pages=[initial_fetch, correction]))
    assert collect_sorted_tuples(store.read("match_results"), "extra") == [("A",)]


def test_late_listing_inserts_new_keys_without_overwriting_newer_batch(store_of):
    late_listing, newer_listing = batches("1:a 2:b", "1:A 3:c")
    run_full_refresh(store_of(listing_pages=[newer_listing]))
    store = run_full_refresh(store_of(listing_pages=[late_listing, newer_listing]))
    assert dict(
        collect_sorted_tuples(store.read("match_results"), "matchid", "extra")
    ) == {"1": "A", "2": "b", "3": "c"}
    assert store.read("rejected_pages").isEmpty()
    assert run_full_refresh(store).version == store.version


def test_skipped_match_page_is_ingested_once_late_listing_references_it(store_of):
    late_listing, newer_listing = batches("1:a", "2:b")
    pages = [match_fetch(int(mid), VALID_PAGE, mid=mid, batch=2) for mid in "123"]
    store = run_full_refresh(store_of(listing_pages=[newer_listing], match_pages=pages))
    assert collect_sorted_tuples(store.read("match_details"), "mid") == [("2",)] * 2
    store = run_full_refresh(
        store_of(listing_pages=[late_listing, newer_listing], match_pages=pages)
    )
    assert (
        collect_sorted_tuples(store.read("match_details"), "mid")
        == [("1",)] * 2 + [("2",)] * 2
    )


def test_match_page_selection_uses_keys_and_deduplicates_fetches(store_of, monkeypatch):
    def spy_chosen_pages(pages_df):
        input_columns.extend(pages_df.columns)
        return chosen_pages(pages_df)

    input_columns = []
    page_without_stats = match_page(detail())
    monkeypatch.setattr("matchlake.plans.updates.chosen_pages", spy_chosen_pages)
    pages = [
        *(
            match_fetch(fetch_id, html, mid="1")
            for fetch_id, html in enumerate(
                [page_without_stats, VALID_PAGE, ERROR_PAGE], 1
            )
        ),
        match_fetch(4, page_without_stats, mid="1", batch=2),
        *[match_fetch(5, VALID_PAGE, mid="2")] * 2,
    ]
    store = run_full_refresh(
        store_of(listing_pages=batches("1:a 2:b"), match_pages=pages)
    )
    assert (
        collect_sorted_tuples(store.read("match_details"), "mid")
        == [("1",)] * 2 + [("2",)] * 2
    )
    assert collect_sorted_tuples(
        run_log(store).filter("table_name = 'match_details'"), "batch", "new_rows"
    ) == [(1, 4), (2, 0)]
    assert "fetch_id" in input_columns and "page_text" not in input_columns


def test_failed_batch_commits_nothing_and_is_retried_on_restart(store_of, monkeypatch):
    pages = [
        match_fetch(batch, VALID_PAGE, mid=str(batch), batch=batch) for batch in (1, 2)
    ]
    store = store_of(
        listing_pages=batches("1:a", "2:b"),
        match_pages=[*pages, match_fetch(9, None, batch=2)],
    )
    original_write = DetailsUpdate.write

    def fail_in_second_batch(update: DetailsUpdate, batch: int) -> None:
        if batch == 2:
            raise OSError("disk full")
        original_write(update, batch)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(DetailsUpdate, "write", fail_in_second_batch)
        run_full_refresh(store)
    interrupted_store = Store(store.spark, store.root)
    assert collect_sorted_tuples(
        interrupted_store.read("match_results"), "matchid"
    ) == [("1",)]
    assert (
        collect_sorted_tuples(interrupted_store.read("match_details"), "mid")
        == [("1",)] * 2
    )

    recovered_store = run_full_refresh(store)
    assert collect_sorted_tuples(
        run_log(recovered_store).filter("table_name = 'match_details'"),
        "batch",
        "n_rows",
    ) == [(1, 2), (2, 4)]
    assert collect_sorted_tuples(
        recovered_store.read("rejected_pages"), "fetch_id", "reason"
    ) == [(9, "download")]
    assert run_full_refresh(store).version == recovered_store.version


def test_refresh_resumes_after_last_bootstrapped_batch(store_of):
    store = store_of(listing_pages=batches("1:a", "1:A 2:b"))
    bootstrap(
        store,
        store.read("listing_pages").filter("batch = 1"),
        store.read("match_pages"),
        store.read("blocked_ids"),
    )
    refreshed_store = run_full_refresh(store)
    assert collect_sorted_tuples(
        refreshed_store.read("match_results"), "matchid", "extra"
    ) == [("1", "A"), ("2", "b")]
    assert set(collect_sorted_tuples(run_log(refreshed_store), "batch")) == {(2,)}


def test_nothing_is_written_when_no_match_is_missing(store_of):
    store = store_of(
        match_results=[result()],
        match_details=[detail()],
        match_pages=[match_fetch(1, None)],
    )
    mtimes_before = get_file_mtimes(store.root)
    assert backfill.refresh_matches(store, store.read("match_pages")) == (0, 0, 0)
    assert get_file_mtimes(store.root) == mtimes_before


def test_restarted_backfill_parses_only_missing_matches(store_of, monkeypatch):
    match_ids = [str(mid) for mid in range(12)]
    pages = [
        match_fetch(int(mid), VALID_PAGE if mid != "5" else ERROR_PAGE, mid=mid)
        for mid in match_ids
    ]
    store = store_of(match_results=[*map(result, match_ids)], match_pages=pages)
    partial_progress = next(
        backfill.backfill_matches(store, store.read("match_pages"), portion_matches=4)
    )
    restarted_store = Store(store.spark, store.root)
    stored_ids = {
        mid
        for (mid,) in collect_sorted_tuples(
            restarted_store.read("match_details"), "mid"
        )
    }
    assert (
        0
        < len(stored_ids)
        == partial_progress.stored
        <= partial_progress.done
        < partial_progress.missing
        == 12
    )

    parsed_ids = []
    original_parse = backfill.parse_match_pages

    def spy_parse_match_pages(pages_df):
        parsed_ids.extend(row.mid for row in pages_df.collect())
        return original_parse(pages_df)

    monkeypatch.setattr(backfill, "parse_match_pages", spy_parse_match_pages)
    *_, final_progress = backfill.backfill_matches(
        restarted_store, store.read("match_pages"), portion_matches=6
    )
    assert sorted(parsed_ids) == sorted(set(match_ids) - stored_ids)
    assert final_progress == (len(parsed_ids), len(parsed_ids) - 1, len(parsed_ids))
    assert collect_sorted_tuples(
        restarted_store.read("match_details"), "mid"
    ) == sorted([(mid,) for mid in match_ids if mid != "5"] * 2)


def test_fill_missing_scoreboards_is_idempotent(store_of):
    store = store_of(
        match_details=[detail(), detail(), detail("101")],
        match_pages=[match_fetch(1, VALID_PAGE)],
    )
    for _ in range(2):
        backfill.fill_missing_scoreboards(store, store.read("match_pages"))
        assert collect_sorted_tuples(store.read("match_details"), "mid", "map") == [
            ("100", "Belfry"),
            ("100", "all"),
            ("101", "all"),
        ]
        assert store.version == 1


def test_rebuilding_month_leaves_other_partitions_unchanged(spark, store):
    december = detail("1", time=NEW_YEAR_EPOCH_SECONDS - 1)
    january = detail("2", time=NEW_YEAR_EPOCH_SECONDS)
    publish_flat_tables(store, make_df(spark, "match_details", [december, january]))
    december_partition = store.folders("team_results")[0]
    mtimes_before = get_file_mtimes(store.root)
    updated_rows = [
        december | {"mid": "ignored"},
        january | {"mid": "3"},
        detail("ignored", time=NEW_YEAR_EPOCH_SECONDS + 31 * SECONDS_PER_DAY),
    ]
    publish_flat_tables(
        store, make_df(spark, "match_details", updated_rows), date(2017, 1, 31)
    )
    assert set(collect_sorted_tuples(store.read("team_results"), "month", "mid")) == {
        (date(2016, 12, 1), "1"),
        (date(2017, 1, 1), "3"),
    }
    assert december_partition.endswith(
        "month=2016-12-01"
    ) and december_partition in store.folders("team_results")
    assert mtimes_before.items() <= get_file_mtimes(store.root).items()


def test_archive_round_trip_preserves_pages(spark, tmp_path):
    texts = ["", "ends in a line feed\n", "a\r\nb\n\nØrv 𝔵 影"]
    pages = [
        listing_fetch(index, text, page_offset=100) for index, text in enumerate(texts)
    ]
    superseded = [
        listing_fetch(-1, "older", listing_id=1, page_offset=100),
        listing_fetch(9, None, listing_id=1, page_offset=100),
    ]
    write_archive(
        make_df(spark, "listing_pages", pages + superseded), str(tmp_path / "archive")
    )
    archived_df = read_archive(spark, str(tmp_path / "archive"))
    assert collect_sorted_tuples(archived_df, "listing_id", "page_offset", "html") == [
        (index, 100, text) for index, text in enumerate(texts)
    ]
    assert len(list(tmp_path.rglob("*.gz"))) == len(texts)


def test_invalid_archive_files_are_rejected(store, tmp_path):
    archive_dir = tmp_path / "archive"
    compressed_page = gzip.compress(listing_page([result()]).encode())
    archive_dir.mkdir()
    files = {
        "page=7_100.html.gz": compressed_page,
        "page=7_200.html.gz": gzip.compress(ERROR_PAGE.encode()),
        "page=7_300.html.gz": compressed_page[:40],
        "notes.gz": compressed_page,
    }
    for name, content in files.items():
        (archive_dir / name).write_bytes(content)
    assert collect_sorted_tuples(
        backfill_from_archive(store, str(archive_dir)),
        "listing_id",
        "page_offset",
        "matchid",
    ) == [(7, 100, "100")]
    reasons = collect_sorted_tuples(
        store.read("rejected_files"), "page_offset", "reason"
    )
    assert reasons == [
        (200, "server_error"),
        (300, "unreadable"),
        (None, "unknown_path"),
    ]


def test_records_round_trip_and_invalid_records_are_rejected(spark, store, tmp_path):
    cells = [{"name": "fk", "value": ""}, {"name": "hs", "value": "4"}]
    rows = [
        detail("007", t1="", stats=[line(adr=None, other=cells), None, line(None)]),
        detail(),
        detail(),
    ]
    write_records(
        make_df(spark, "match_details", rows).coalesce(1), str(tmp_path / "records")
    )
    record = json.loads(
        next(tmp_path.glob("records/*.json")).read_text().splitlines()[0]
    )
    assert "veto" not in record
    assert record["stats"][0].keys() == {
        "sid",
        "tid",
        "pid",
        "players",
        "kd",
        "plus-minus",
        "kast",
        "rating",
        "fk",
        "hs",
    }

    invalid_records = {
        '{"mid": "1", "map"': "unparsable",
        '{"mid": "1", "map": "all", "time": "noon"}': "unparsable",
        '{"mid": "1"}': "missing_key",
    }
    (tmp_path / "records" / "faulty.json").write_text("\n".join(invalid_records))
    assert_same_rows(import_records(store, str(tmp_path / "records")), rows)
    assert (
        dict(collect_sorted_tuples(store.read("rejected_records"))) == invalid_records
    )
