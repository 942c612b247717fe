"""Tests for late-arriving listings, received after newer crawl batches were applied. All pages are synthetic."""

from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from matchlake.plans.bootstrap import bootstrap
from matchlake.plans.consolidation import consolidate_table
from matchlake.plans.refresh import (
    catch_up,
    read_list_entries,
    merge_late_listings,
    refresh_list,
    read_update_log,
)
from matchlake.plans.updates import ListUpdate, read_rows_with_lineage
from matchlake.sources.store import Store
from matchlake.website import LISTING_KINDS, RESULTS, TOURNAMENTS, ListingKind
from tests.support.compare import assert_same_rows, collect_sorted_tuples
from tests.support.made_up import (
    make_df,
    listing_fetch,
    result,
    tournament,
    write_tables,
)
from tests.support.markup import listing_page
from tests.support.plain_crawl import ReferenceCrawl

LABEL_COLUMNS = {RESULTS: "extra", TOURNAMENTS: "name"}


def entries(kind: ListingKind, entry_spec: str) -> list[dict]:
    """Build listing entries from ``key:label`` tokens, e.g. ``"2:B 3:c"`` gives keys 2 and 3 with labels B and c."""
    make_row = result if kind == RESULTS else tournament
    return [
        make_row(token[0], row_no=row_no, **{LABEL_COLUMNS[kind]: token[2]})
        for row_no, token in enumerate(entry_spec.split())
    ]


def fetch(
    kind: ListingKind,
    fetch_id: int,
    batch: int,
    entry_spec: str,
    total: int | None = None,
    **overrides: int,
) -> dict:
    return listing_fetch(
        fetch_id,
        listing_page(entries(kind, entry_spec), total),
        kind=kind.name,
        batch=batch,
        **overrides,
    )


def format_table_state(store: Store, kind: ListingKind) -> str:
    """Format the table's current rows as space-separated ``key:label@fetch_id`` tokens."""
    rows = collect_sorted_tuples(
        read_rows_with_lineage(Store(store.spark, store.root), kind),
        kind.key,
        LABEL_COLUMNS[kind],
        "fetch_id",
    )
    return " ".join(f"{key}:{label}@{fetch_id or ''}" for key, label, fetch_id in rows)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that reopens the test's store and runs a job on the given listing pages."""

    def run_job(job, *pages: dict) -> Store:
        store = Store(spark, str(tmp_path / "tables"))
        job(
            store,
            make_df(spark, "listing_pages", list(pages)),
            store.read("blocked_ids"),
        )
        return store

    return run_job


@pytest.mark.parametrize("kind", LISTING_KINDS, ids=lambda kind: kind.name)
def test_resolves_version_conflicts_by_crawl_order(deliver, tmp_path, kind):
    def run_refresh(store, pages_df, blocked_ids_df):
        refresh_list(store, kind, pages_df, blocked_ids_df)

    initial_tables = {
        kind.table: entries(kind, "1:s 2:s 3:s 7:s"),
        "blocked_ids": [{"id": "9", "kind": kind.name}],
    }
    write_tables(tmp_path / "tables", **initial_tables)
    first_page = fetch(kind, 20, 2, "1:m 2:m 3:m", total=kind.page_size + 1)
    late_page = fetch(
        kind,
        21,
        2,
        "4:m 5:m 9:m",
        total=kind.page_size + 1,
        listing_id=20,
        page_offset=kind.page_size,
    )
    on_time_pages = [
        fetch(kind, 10, 1, "2:o 6:o"),
        first_page,
        fetch(kind, 30, 3, "3:n 4:n"),
    ]
    store = deliver(run_refresh, *on_time_pages)
    assert collect_sorted_tuples(
        store.read("rejected_listings"), "listing_id", "reason"
    ) == [(20, "missing_page")]
    consolidate_table(store, kind.table)

    store = deliver(run_refresh, *on_time_pages, late_page)
    assert (
        format_table_state(store, kind)
        == "1:m@20 2:m@20 3:n@30 4:n@30 5:m@21 6:o@10 7:s@"
    )
    assert (
        store.read(kind.table).count() == 7
        and store.read("rejected_listings").isEmpty()
    )
    assert collect_sorted_tuples(
        read_update_log(store).filter("late"), "batch", "new_rows", "n_rows"
    ) == [(2, 2, 7)]
    assert deliver(run_refresh, *on_time_pages, late_page).version == store.version


def test_late_update_requires_new_key_and_preserves_newer_bootstrap_rows(
    spark, deliver, tmp_path
):
    def run_bootstrap(store, pages_df, blocked_ids_df):
        bootstrap(store, pages_df, store.read("match_pages"), blocked_ids_df)

    write_tables(tmp_path / "tables")
    store = deliver(
        run_bootstrap, fetch(RESULTS, 5, 2, "1:a 2:a"), fetch(RESULTS, 1, 3, "4:a")
    )
    late_pages = [
        fetch(RESULTS, 4, 2, "1:x 3:x"),
        fetch(RESULTS, 6, 2, "2:y"),
        fetch(RESULTS, 7, 3, "1:z 4:z"),
    ]
    pages_path = (
        write_tables(tmp_path / "late", listing_pages=late_pages)
        + "/listing_pages.parquet"
    )
    report_df = catch_up(spark, pages_path, store.root).filter(
        "table_name = 'match_results'"
    )
    assert collect_sorted_tuples(report_df, "batch", "new_rows", "late") == [
        (2, 1, True),
        (3, 0, False),
    ]
    assert format_table_state(store, RESULTS) == "1:a@5 2:y@6 3:x@4 4:a@1"
    assert catch_up(spark, pages_path, store.root).isEmpty()


def test_late_merge_resumes_after_partial_failure(deliver, tmp_path, monkeypatch):
    def fail_in_second_batch(update: ListUpdate, batch: int) -> None:
        original_write(update, batch)
        if batch == 2:
            raise OSError("disk full")

    write_tables(tmp_path / "tables")
    store = deliver(merge_late_listings, fetch(TOURNAMENTS, 3, 3, "1:n"))
    original_write = ListUpdate.write
    late_pages = [
        fetch(TOURNAMENTS, 1, 1, "1:o 2:o"),
        fetch(TOURNAMENTS, 2, 2, "1:m 2:m 3:m"),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(ListUpdate, "write", fail_in_second_batch)
        deliver(merge_late_listings, *late_pages)
    assert format_table_state(store, TOURNAMENTS) == "1:n@3 2:o@1"
    assert (
        format_table_state(deliver(merge_late_listings, *late_pages), TOURNAMENTS)
        == "1:n@3 2:m@2 3:m@2"
    )


def test_out_of_order_deliveries_match_reference_merge(spark, data_dir, store):
    source_store = Store(spark, data_dir)
    reference = ReferenceCrawl(data_dir)
    store.start_from(source_store, RESULTS.table, TOURNAMENTS.table)
    delivery_order = [2, 0, 1]
    for bucket in delivery_order:
        pages_df = source_store.read("listing_pages").filter(
            F.pmod(F.col("listing_id") + F.col("batch"), F.lit(3)) == bucket
        )
        merge_late_listings(store, pages_df, source_store.read("blocked_ids"))
    expected_rows, expected_log = reference.merged(
        lambda page: delivery_order.index(
            sum(itemgetter("listing_id", "batch")(page)) % 3
        )
    )
    assert_same_rows(read_list_entries(store), expected_rows)
    assert (
        collect_sorted_tuples(
            read_update_log(store).filter("new_rows > 0"),
            "table_name",
            "batch",
            "new_rows",
        )
        == expected_log
    )
