"""Incremental updates of the stored tables from a series of crawl batches.

Whether a batch changes a table depends on earlier batches, but only through the keys they contain. The effect of all
pending batches is therefore computed in one pass over the stored keys, and their rows are staged in one job.
Applying a batch then only requires adding its files to a commit.

Conflicting versions of a result or tournament are resolved by crawl order, not by the order in which batches are
applied. Each listing table therefore has a lineage table that records the crawl position of each merged entry.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.extraction.listings import ARRIVAL_ORDER
from matchlake.extraction.matches import chosen_pages, match_rows, n_match_rows
from matchlake.operators.joins import skew_join, semi_join, anti_join
from matchlake.operators.rows import keep_last, union_all
from matchlake.operators.sequences import add_sequence_id
from matchlake.plans.steps import concurrently
from matchlake.sources.scratch import materialize, materialize_measured
from matchlake.sources.store import MOST_ADDITIONS, Store
from matchlake.website import DETAILS, RESULTS, ListingKind

# Records the batches in which refreshes added and purged each result. Used to validate late-arriving match pages.
RESULT_LIFETIMES = "result_lifetimes"


def last_batch(store: Store, table: str) -> int | None:
    """Return the latest batch that changed the results or tournaments table."""
    return store.note(f"{table}.last_batch")


def mark_changed(store: Store, table: str, batch: int | None) -> None:
    """Record the latest batch that changed the results or tournaments table."""
    store.set_note(f"{table}.last_batch", batch)


def lineage_table_name(kind: ListingKind) -> str:
    """Return the name of the table that holds the key and ``ARRIVAL_ORDER`` of each merged entry."""
    return f"{kind.table}_origins"


def read_rows_with_lineage(store: Store, kind: ListingKind) -> DataFrame:
    """Read the current row per key with its ``ARRIVAL_ORDER`` columns, which are null if it has no source page."""
    latest_rows = keep_last(store.read(kind.table), [kind.key], ["row_no"])
    if not store.has(lineage_table_name(kind)):
        return latest_rows.withColumns(
            dict.fromkeys(ARRIVAL_ORDER, F.lit(None).cast("long"))
        )
    lineage = keep_last(store.read(lineage_table_name(kind)), [kind.key], ARRIVAL_ORDER)
    return latest_rows.join(
        lineage.withColumns({c: F.col(c).cast("long") for c in ARRIVAL_ORDER}),
        kind.key,
        "left",
    )


def get_blocked_keys(blocked_ids: DataFrame, kind: ListingKind) -> DataFrame:
    """Return the blocked IDs for a listing kind, aliased to its key column."""
    return blocked_ids.filter(F.col("kind") == kind.name).select(
        F.col("id").alias(kind.key)
    )


def drop_blocked(df: DataFrame, kind: ListingKind, blocked_ids: DataFrame) -> DataFrame:
    """Drop rows whose key is blocked."""
    return df.join(get_blocked_keys(blocked_ids, kind), kind.key, "anti").select(
        df.columns
    )


def compact_rows(df: DataFrame, kind: ListingKind, blocked_ids: DataFrame) -> DataFrame:
    """Deduplicate by key and drop blocked keys. Keeps the last row by ``row_no``, regardless of timestamp."""
    return drop_blocked(keep_last(df, [kind.key], ["row_no"]), kind, blocked_ids)


def upsert(
    target: DataFrame, updates: DataFrame, kind: ListingKind, blocked_ids: DataFrame
) -> DataFrame:
    """Return ``target`` merged with ``updates``, whose ``row_no`` values must continue from the target's."""
    return compact_rows(
        target.unionByName(updates.select(target.columns)), kind, blocked_ids
    )


class ListUpdate:
    """A pending upsert of entries from complete listings into the results or tournaments table.

    ``new_rows`` maps each batch to be written to the number of its entries whose key is not in the table just before
    it is applied. A batch is written if it has such entries, or if it is the partially written ``resumed_batch``.

    Batches may arrive out of order. Entries in a late batch are skipped if the table already holds their key from a
    later crawl position.
    """

    def __init__(
        self,
        store: Store,
        kind: ListingKind,
        entries: DataFrame,
        blocked: DataFrame,
        resumed_batch: int | None = None,
    ):
        self.table = kind.table
        self._store = store
        self._kind = kind
        self._blocked = blocked
        entries = add_sequence_id(entries, ARRIVAL_ORDER, "arrival")
        key_sources = [
            store.read(kind.table).select(kind.key, "row_no"),
            entries.select(kind.key, "batch", "arrival"),
            get_blocked_keys(blocked, kind).withColumn("blocked", F.lit(True)),
        ]
        key_stats = (
            union_all(key_sources)
            .groupBy(kind.key)
            .agg(
                F.count("row_no").alias("stored_rows"),
                F.max("row_no").alias("last_row"),
                F.min("batch").alias("first_batch"),
                F.min("arrival").alias("first_arrival"),
                (F.count("blocked") > 0).alias("blocked"),
            )
        )
        self._keys, metrics = materialize_measured(
            key_stats.withColumn("stored", F.col("stored_rows") > 0),
            rows=F.sum("stored_rows"),
            ids=F.count_if("stored"),
            allowed=F.count_if(F.col("stored") & ~F.col("blocked")),
            last_row=F.max("last_row"),
        )
        self._entries = entries.withColumn(
            "row_no", F.col("arrival") + (metrics["last_row"] or 0) + 1
        )
        self._stored_size = metrics["rows"] or 0, metrics["ids"]
        self.new_rows, self._sizes = self._count(metrics["allowed"], resumed_batch)
        self._first_written = min(self.new_rows, default=None)
        self._newest = last_batch(store, kind.table)
        # Only the first write can rewrite the table, to drop duplicate and blocked keys or to compact earlier updates.
        over_limit = store.additions(kind.table) + len(self.new_rows) > MOST_ADDITIONS
        self._rewritten_in = (
            self._first_written
            if over_limit or self._stored_size[0] > metrics["allowed"]
            else None
        )
        self._staged: list[Callable[[int], None]] = []

    def _count(
        self, table_size: int, resumed_batch: int | None
    ) -> tuple[dict[int, int], dict[int, int]]:
        """Return the new row count and resulting table size per batch to write, given the unblocked stored key count.

        A key that is not stored is new in the first batch that contains it, or in every batch if it is blocked. A
        stored key that is blocked is purged by the first write, and counts as new from then on.
        """
        is_stored = F.col("stored")
        is_blocked = F.col("blocked")
        per_batch = skew_join(self._entries, self._keys, self._kind.key).groupBy(
            "batch"
        )
        counts = per_batch.agg(
            F.count_if(
                ~is_stored & (is_blocked | (F.col("batch") == F.col("first_batch")))
            ),
            F.count_if(is_stored & is_blocked),
            F.count_if(
                ~is_stored & ~is_blocked & (F.col("arrival") == F.col("first_arrival"))
            ),
        )
        new_rows, sizes = {}, {}
        for batch, n_new, n_purged, n_added in sorted(counts.collect()):
            count = n_new + n_purged if new_rows else n_new
            table_size = table_size + n_added
            if count or batch == resumed_batch:
                new_rows[batch], sizes[batch] = count, table_size
        return new_rows, sizes

    def _drop_outdated(self) -> None:
        """Drop stale entries whose crawl position is at or before that of the stored row with the same key."""
        key = self._kind.key
        lineage_table = lineage_table_name(self._kind)
        if (
            not self._store.has(lineage_table)
            or self._newest is None
            or self._newest < self._first_written
        ):
            return
        position = F.struct(*ARRIVAL_ORDER)
        lineage = self._store.read(lineage_table).filter(
            F.col("batch") >= self._first_written
        )
        lineage = semi_join(
            lineage.groupBy(key).agg(F.max(position).alias("rival")),
            self._keys.filter("stored"),
            key,
        )
        entries = skew_join(self._entries, lineage, key, "left")
        self._entries = materialize(
            entries.filter(F.isnull("rival") | (position > F.col("rival"))).drop(
                "rival"
            )
        )

    def _lifetimes(self) -> DataFrame:
        """Return the batches that will add and purge each stored or incoming key, or null where not applicable."""
        is_stored = F.col("stored")
        is_blocked = F.col("blocked")
        return self._keys.filter(is_stored | ~is_blocked).select(
            self._kind.key,
            F.when(~is_stored, F.col("first_batch")).alias("added_in"),
            F.when(is_blocked, F.lit(self._first_written))
            .cast("long")
            .alias("purged_in"),
        )

    def size_after(self, batch: int) -> tuple[int, int]:
        """Return the table's row count and distinct key count after a batch is applied."""
        sizes = [size for batch_id, size in self._sizes.items() if batch_id <= batch]
        return (sizes[-1], sizes[-1]) if sizes else self._stored_size

    def stage(self) -> None:
        """Write the rows of all batches without committing them."""
        if not self.new_rows:
            return
        kind, store = self._kind, self._store
        self._drop_outdated()
        merged = drop_blocked(
            self._entries.filter(F.col("batch").isin(list(self.new_rows))),
            kind,
            self._blocked,
        )
        appends = merged.filter(~F.col("batch").eqNullSafe(self._rewritten_in)).select(
            "batch", "row_no", *kind.fields
        )
        lineage = merged.select(kind.key, *ARRIVAL_ORDER, F.col("batch").alias("of"))
        writes = [
            partial(store.stage, self.table, appends, "batch", kind.key),
            partial(store.stage, lineage_table_name(kind), lineage, "of"),
        ]
        if kind == RESULTS:
            changes = (
                self._lifetimes()
                .withColumn("batch", F.coalesce("added_in", "purged_in"))
                .dropna(subset="batch")
            )
            writes.append(partial(store.stage, RESULT_LIFETIMES, changes, "batch"))
        self._staged = concurrently(store.spark, writes)

    def listed_by_then(self, df: DataFrame, join_key: str) -> DataFrame:
        """Keep rows whose key is in the results table as of the end of their own ``batch``, applied or pending."""
        lifetimes = self._lifetimes()
        if self._store.has(RESULT_LIFETIMES):
            lifetimes = lifetimes.unionByName(
                self._store.read(RESULT_LIFETIMES)
            ).groupBy(self._kind.key)
            lifetimes = lifetimes.agg(
                *(F.max(c).alias(c) for c in ("added_in", "purged_in"))
            )
        batch = F.col("batch")
        added_in = F.col("added_in")
        purged_in = F.col("purged_in")
        is_absent = (batch < added_in) | (
            (batch >= purged_in) & (added_in.isNull() | (added_in <= purged_in))
        )
        with_lifetimes = skew_join(
            df, lifetimes.withColumnRenamed(self._kind.key, join_key), join_key
        )
        return with_lifetimes.filter(~is_absent.eqNullSafe(True)).select(df.columns)

    def write(self, batch: int) -> None:
        """Apply a staged batch, including its updates to existing rows."""
        if batch == self._rewritten_in:
            updates = self._entries.filter(F.col("batch") == batch)
            self._store.replace(
                self.table,
                upsert(
                    self._store.read(self.table), updates, self._kind, self._blocked
                ),
            )
        for apply_batch in self._staged:
            apply_batch(batch)
        if self._newest is None or self._newest < batch:
            mark_changed(self._store, self.table, batch)


class DetailsUpdate:
    """A pending append of parsed match pages to the match table; used like a ``ListUpdate``.

    A missing match is appended by the first batch that has a valid page for it once it is in the results table. Parsed
    pages are large, so they are selected by key and read in full only once, to build the rows.
    """

    table = DETAILS

    def __init__(self, store: Store, parsed_pages: DataFrame, results: ListUpdate):
        self._store = store
        stored_ids, stored_metrics = materialize_measured(
            store.read(DETAILS).groupBy("mid").count(),
            rows=F.sum("count"),
            ids=F.count("*"),
        )
        self._stored_size = stored_metrics["rows"] or 0, stored_metrics["ids"]
        self._good = parsed_pages.filter(F.isnull("reason"))
        fetches = self._good.groupBy("mid", "batch", "fetch_id", "reason").agg(
            F.max(n_match_rows()).alias("n_rows"), (F.count("*") > 1).alias("repeated")
        )
        self._chosen, fetch_metrics = materialize_measured(
            anti_join(
                chosen_pages(results.listed_by_then(fetches, "mid")), stored_ids, "mid"
            ),
            repeats=F.count_if("repeated"),
        )
        self._has_repeats = fetch_metrics["repeats"] > 0
        counts = (
            self._chosen.groupBy("batch").agg(F.sum("n_rows"), F.count("*")).collect()
        )
        self._new_ids = {batch: n_matches for batch, _, n_matches in counts}
        self.new_rows = {batch: n_rows for batch, n_rows, _ in counts}
        self._staged: list[Callable[[int], None]] = []

    def size_after(self, batch: int) -> tuple[int, int]:
        """Return the table's row count and distinct match count after a batch is applied."""
        n_rows, n_ids = (
            sum(n for b, n in counts.items() if b <= batch)
            for counts in (self.new_rows, self._new_ids)
        )
        return self._stored_size[0] + n_rows, self._stored_size[1] + n_ids

    def _pages(self) -> DataFrame:
        """Return the selected page for each match, deduplicating fetches that were delivered more than once."""
        join_key = F.struct("mid", "batch", "fetch_id").alias("fetch")

        def select_pages(fetches: DataFrame) -> DataFrame:
            return skew_join(
                self._good.select("*", join_key),
                fetches.select(join_key),
                "fetch",
                "semi",
            ).drop("fetch")

        pages = select_pages(self._chosen.filter(~F.col("repeated")))
        if not self._has_repeats:
            return pages
        return pages.unionByName(
            keep_last(
                select_pages(self._chosen.filter("repeated")), ["mid"], [n_match_rows()]
            )
        )

    def stage(self) -> None:
        """Write the rows of all batches without committing them."""
        if self.new_rows:
            self._staged = [
                self._store.stage(DETAILS, match_rows(self._pages(), "batch"), "batch")
            ]

    def write(self, batch: int) -> None:
        """Append a batch's matches."""
        for apply_batch in self._staged:
            apply_batch(batch)
