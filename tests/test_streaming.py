"""Test streaming jobs that restart after each micro-batch, with late, duplicate and out-of-order input."""

from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from matchlake.plans.refresh import run_log
from matchlake.sources.store import Store
from matchlake.sources.tables import stream_table
from matchlake.streaming import ingest, monitoring, play
from matchlake.streaming.sinks import HistoryTable, UpsertTable
from tests.support.compare import collect_sorted_tuples
from tests.support.made_up import (
    CRAWL_START,
    SECONDS_PER_DAY,
    NEW_YEAR_EPOCH_SECONDS,
    make_arrow_table,
    make_split_batch,
    detail,
    make_df,
    line,
    listing_fetch,
    match_fetch,
    result,
    tournament,
    write_tables,
)
from tests.support.markup import ERROR_PAGE, UNRELATED_PAGE, listing_page, match_page


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to source tables, runs a streaming job on them and returns the store."""
    file_counter = count()
    root = write_tables(tmp_path / "store")

    def run_job(start_query, **tables: list[dict]) -> Store:
        for name, rows in tables.items():
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows),
                tmp_path / name / f"{next(file_counter)}.parquet",
            )
        streams = [stream_table(spark, str(tmp_path / name), name) for name in tables]
        start_query(*streams, Store(spark, root)).awaitTermination()
        return Store(spark, root)

    return run_job


@pytest.fixture
def offline_records(spark):
    online_tournaments_df = make_df(
        spark, "tournaments", [tournament("11", type="Online")] * 2
    )
    return lambda matches_df, store: play.start_offline_records(
        matches_df, online_tournaments_df, store
    )


def epoch_to_datetime(seconds: int) -> datetime:
    return datetime.fromtimestamp(seconds, UTC).replace(tzinfo=None)


def simulate_crash_before_checkpoint_commit(store: Store) -> None:
    """Simulate a first micro-batch that crashed between the store commit and Spark's checkpoint commit."""
    for commit_file in Path(store.root).glob("_streams/*/commits/*"):
        commit_file.unlink()


def test_replayed_micro_batch_is_counted_once(deliver, offline_records):
    simulate_crash_before_checkpoint_commit(
        deliver(offline_records, match_details=[detail(), detail(eventid="11")])
    )
    store = deliver(offline_records, match_details=[detail(t1="tie:1", t2="tie:1")])
    assert collect_sorted_tuples(play.read_offline_records(store)) == [
        ("1", "all", 2, 1, 0, 0.5),
        ("2", "all", 2, 0, 1, 0.0),
    ]


def test_failed_micro_batch_is_fully_applied_on_restart(
    deliver, offline_records, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(Store, "set_note", raise_disk_full)
        deliver(offline_records, match_details=[detail()])
    store = deliver(offline_records, match_details=[])
    assert collect_sorted_tuples(play.read_offline_records(store), "id", "played") == [
        ("1", 1),
        ("2", 1),
    ]


def test_upsert_table_compaction_preserves_rows(spark, store):
    table = UpsertTable("steps", keys=["id"], most_folders=3)
    for step in range(4):
        table.merge(
            store, spark.range(step, step + 2).selectExpr("id", f"{step} AS step")
        )
    assert collect_sorted_tuples(table.read(store)) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
    ]
    assert len(store.folders("steps")) == 2


def test_refresh_applies_listings_immediately_and_match_pages_as_of_their_batch(
    deliver,
):
    listing_fetches = [
        listing_fetch(batch, listing_page([result(str(batch))]), batch=batch)
        for batch in (1, 2)
    ]
    listing_fetches.append(
        listing_fetch(3, listing_page([tournament()]), kind="tournaments", batch=2)
    )
    early_fetch = match_fetch(2, match_page(detail()), mid="2")
    store = deliver(ingest.start_refresh, listing_pages=listing_fetches, match_pages=[])
    assert collect_sorted_tuples(store.read("match_results"), "matchid") == [
        ("1",),
        ("2",),
    ]
    assert collect_sorted_tuples(store.read("tournaments"), "id") == [("10",)]

    deliver(
        ingest.start_refresh,
        listing_pages=[],
        match_pages=[match_fetch(1, match_page(detail()), mid="1"), early_fetch],
    )
    store = deliver(
        ingest.start_refresh, listing_pages=listing_fetches, match_pages=[early_fetch]
    )
    assert collect_sorted_tuples(store.read("match_results"), "matchid") == [
        ("1",),
        ("2",),
    ]
    assert collect_sorted_tuples(store.read("match_details"), "mid") == [("1",)]
    assert store.read("rejected_pages").isEmpty()
    assert run_log(store).count() == 6


def test_match_pages_are_buffered_only_while_ahead_of_listings(deliver):
    early_fetches = [
        match_fetch(batch, match_page(detail()), mid=str(batch), batch=batch)
        for batch in (1, 2)
    ]
    assert (
        deliver(ingest.start_refresh, listing_pages=[], match_pages=early_fetches)
        .read("match_details")
        .isEmpty()
    )
    listing = listing_fetch(1, listing_page([result("1"), result("2")]))
    store = deliver(ingest.start_refresh, listing_pages=[listing], match_pages=[])
    assert collect_sorted_tuples(store.read("match_details"), "mid") == [("1",)]
    ingest.apply_waiting_pages(store)
    assert collect_sorted_tuples(store.read("match_details"), "mid") == [("1",), ("2",)]


def test_crawl_batch_split_across_micro_batches_is_fully_applied(deliver):
    first_part, second_part = make_split_batch()
    for part in first_part, second_part, first_part:
        store = deliver(ingest.start_refresh, **part)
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


def played_on(day: int) -> dict:
    return {
        "match_details": [
            detail(
                str(day),
                "Belfry",
                time=NEW_YEAR_EPOCH_SECONDS + day * SECONDS_PER_DAY,
                stats=[line()],
            )
        ]
    }


def listed_on(day: int) -> dict:
    return {
        "match_results": [
            result(str(day), timestamp=NEW_YEAR_EPOCH_SECONDS + day * SECONDS_PER_DAY)
        ]
    }


def fetched_on(day: int) -> dict:
    fetch = match_fetch(day, "", fetched_at=CRAWL_START + timedelta(hours=day))
    return {"listing_pages": [], "match_pages": [fetch]}


@pytest.mark.parametrize(
    ("start", "history", "rows_of_day"),
    [
        (play.start_player_windows, "rated_lines", played_on),
        (play.start_team_sessions, "team_appearances", listed_on),
        (monitoring.start_fetch_delays, "match_fetches", fetched_on),
    ],
)
def test_late_micro_batch_reads_only_affected_partitions(
    deliver, start, history, rows_of_day
):
    (recent_folder,) = deliver(start, **rows_of_day(400)).folders(history)
    for file in Path(recent_folder).glob("*.parquet"):
        file.write_bytes(b"deliberately corrupted, so that reading it would fail")
    deliver(start, **rows_of_day(0))
    folders = deliver(start, **rows_of_day(1)).folders(history)
    assert (
        len({Path(folder).name for folder in folders}) == 2 and recent_folder in folders
    )


def test_history_table_writes_only_new_rows(spark, store, monkeypatch):
    def count_written_rows() -> int:
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(store.root).glob("seen/**/*.parquet")
        )

    monkeypatch.setattr("matchlake.sources.store.FOLDERS_PER_TIER", 3)
    history = HistoryTable("seen")
    source_df = spark.range(1_000).selectExpr("id", "id % 2 AS period")
    history.add(store, source_df.filter("id < 900"))
    inserted_df, periods = history.add(store, source_df.filter("id IN (0, 900)"))
    assert (collect_sorted_tuples(inserted_df), periods, count_written_rows()) == (
        [(900, 0)],
        [0],
        901,
    )

    for row_id in range(902, 916, 2):
        store.append_slices("seen", source_df.filter(f"id = {row_id}"), "period")
    assert sorted(collect_sorted_tuples(history.read(store, [0]))) == [
        (row_id, 0) for row_id in range(0, 916, 2)
    ]
    # Nine appends to a partition fill two compaction tiers, so each of its 458 rows has been written three times.
    assert (len(store.folders("seen")), count_written_rows()) == (2, 450 + 3 * 458)


def test_late_page_does_not_overwrite_newer_version(spark, deliver):
    existing_results_df = make_df(
        spark,
        "match_results",
        [
            result("1", row_no=7),
            result("2", row_no=9, extra="kept"),
            result("2", row_no=8),
        ],
    )
    blocked_ids_df = make_df(spark, "blocked_ids", [{"id": "3", "kind": "results"}])

    def start_query(pages_df, store):
        return ingest.start_latest_results(
            pages_df, existing_results_df, blocked_ids_df, store
        )

    deliver(
        start_query,
        listing_pages=[
            listing_fetch(
                1, listing_page([result("1", extra="new", eventid=None)], 500), batch=2
            )
        ],
    )
    store = deliver(
        start_query,
        listing_pages=[
            listing_fetch(2, listing_page([result("1"), result("3")])),
            listing_fetch(3, None),
        ],
    )
    assert collect_sorted_tuples(
        ingest.LATEST_RESULTS.read(store), "matchid", "extra", "eventid"
    ) == [
        ("1", "new", None),
        ("2", "kept", "10"),
    ]
    assert collect_sorted_tuples(
        store.read("rejected_pages"), "fetch_id", "reason"
    ) == [(3, "download")]


def test_match_is_appended_once_from_first_valid_page(spark, deliver):
    results_df = make_df(spark, "match_results", [*map(result, "123")])
    matches_df = make_df(spark, "match_details", [detail("3")])

    def start_query(pages_df, store):
        return ingest.start_append_matches(pages_df, results_df, matches_df, store)

    deliver(
        start_query,
        match_pages=[
            match_fetch(1, match_page(detail()), mid="1"),
            match_fetch(2, ERROR_PAGE, mid="2"),
        ],
    )
    store = deliver(
        start_query,
        match_pages=[
            match_fetch(10 + int(mid), match_page(detail()), mid=mid, batch=2)
            for mid in "1234"
        ],
    )
    assert collect_sorted_tuples(
        store.read(ingest.APPENDED_MATCHES), "mid", "batch"
    ) == [("1", 1), ("2", 2)]
    assert collect_sorted_tuples(store.read("rejected_pages"), "mid", "reason") == [
        ("2", "server_error")
    ]


def test_player_windows_deduplicate_stat_lines(deliver):
    map_detail = detail(map="Belfry", stats=[line(rating="1.0")])
    simulate_crash_before_checkpoint_commit(
        deliver(play.start_player_windows, match_details=[map_detail])
    )
    store = deliver(
        play.start_player_windows,
        match_details=[map_detail, map_detail | {"stats": [line(rating="2.0")]}],
    )
    window_starts = [datetime(2016, 12, day) for day in (15, 22, 29, 8)]
    assert collect_sorted_tuples(play.read_player_windows(store)) == [
        ("11", start, 2, 1.5) for start in window_starts
    ]


def test_late_result_merges_two_sessions(deliver):
    def make_self_match(matchid: str, offset_seconds: int) -> dict:
        return result(
            matchid, id2="1", timestamp=NEW_YEAR_EPOCH_SECONDS + offset_seconds
        )

    store = deliver(
        play.start_team_sessions,
        match_results=[
            make_self_match("a", 0),
            make_self_match("b", 6 * SECONDS_PER_DAY),
            make_self_match("c", 9 * SECONDS_PER_DAY + 1),
        ],
    )
    assert play.read_team_sessions(store).count() == 3
    store = deliver(
        play.start_team_sessions,
        match_results=[make_self_match("a", 3 * SECONDS_PER_DAY)],
    )
    assert set(collect_sorted_tuples(play.read_team_sessions(store))) == {
        (
            "1",
            epoch_to_datetime(NEW_YEAR_EPOCH_SECONDS),
            epoch_to_datetime(NEW_YEAR_EPOCH_SECONDS + 6 * SECONDS_PER_DAY),
            2,
        ),
        (
            "1",
            epoch_to_datetime(NEW_YEAR_EPOCH_SECONDS + 9 * SECONDS_PER_DAY + 1),
            epoch_to_datetime(NEW_YEAR_EPOCH_SECONDS + 9 * SECONDS_PER_DAY + 1),
            1,
        ),
    }


def test_crawl_health_includes_pages_arriving_hours_late(deliver):
    newer_fetch = listing_fetch(1, "", fetched_at=CRAWL_START + timedelta(hours=9))
    deliver(
        monitoring.start_crawl_health,
        listing_pages=[newer_fetch],
        match_pages=[match_fetch(1, None), match_fetch(2, "ø")],
    )
    store = deliver(
        monitoring.start_crawl_health,
        listing_pages=[],
        match_pages=[match_fetch(3, ERROR_PAGE), match_fetch(4, UNRELATED_PAGE)],
    )
    assert collect_sorted_tuples(
        monitoring.CRAWL_HEALTH.read(store).drop("window_start")
    ) == [
        ("match", 4, 1, 1, 2, 2 + len(ERROR_PAGE + UNRELATED_PAGE)),
        ("results", 1, 0, 0, 1, 0),
    ]


def test_listing_progress_is_emitted_only_on_change(deliver):
    def make_fetch(fetch_id: int, offset: int) -> dict:
        return listing_fetch(
            fetch_id, listing_page([], total=101), listing_id=1, page_offset=offset
        )

    for fetch in (make_fetch(1, 100), make_fetch(2, 100), make_fetch(3, 0)):
        store = deliver(monitoring.start_listing_progress, listing_pages=[fetch])
    assert collect_sorted_tuples(
        store.read("listing_progress"), "n_received", "state"
    ) == [(1, "waiting"), (2, "whole")]
    assert collect_sorted_tuples(monitoring.LISTING_PROGRESS.read(store)) == [
        ("results", 1, 1, 101, 2, 2, "whole")
    ]


def test_match_fetch_is_joined_to_late_arriving_listing(deliver):
    delays = [
        timedelta(microseconds=-1),
        timedelta(0),
        timedelta(hours=12),
        timedelta(hours=12, microseconds=1),
    ]
    fetches = [
        match_fetch(index, "", fetched_at=CRAWL_START + delay)
        for index, delay in enumerate(delays)
    ]
    deliver(
        monitoring.start_fetch_delays,
        listing_pages=[],
        match_pages=[*fetches, match_fetch(9, None)],
    )
    store = deliver(
        monitoring.start_fetch_delays,
        listing_pages=[listing_fetch(7, listing_page([result()] * 2))],
        match_pages=[],
    )
    assert collect_sorted_tuples(store.read(monitoring.FETCH_DELAYS)) == [
        (7, 1, "100", 0),
        (7, 2, "100", 43_200_000),
    ]


def test_page_streams_limit_arrow_batch_size(deliver, configure, monkeypatch):
    def merge_spy(table, store, updates_df):
        observed_limits.append(updates_df.sparkSession.conf.get(config_key))
        original_merge(table, store, updates_df)

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_merge = UpsertTable.merge
    observed_limits = []
    configure({config_key: "64MB"})
    monkeypatch.setattr(UpsertTable, "merge", merge_spy)
    store = deliver(
        monitoring.start_crawl_health,
        listing_pages=[],
        match_pages=[match_fetch(1, ERROR_PAGE)],
    )
    assert observed_limits == [str(8 << 20)]
    assert collect_sorted_tuples(
        monitoring.CRAWL_HEALTH.read(store), "pages", "server_errors"
    ) == [(1, 1)]
