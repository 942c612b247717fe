"""Check that store commits are atomic and never modify existing data in place."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from matchlake.plans.consolidation import consolidate_table
from matchlake.sources.scratch import (
    LOCAL_FOLDER_VARIABLE,
    materialize,
    get_scratch_root,
    temporary_steps,
)
from matchlake.sources.store import Store
from tests.support.compare import get_file_mtimes, collect_sorted_tuples
from tests.support.made_up import make_df, result, write_tables


def reopened(store: Store) -> Store:
    return Store(store.spark, store.root)


def test_table_can_be_overwritten_by_query_that_reads_it(spark, store):
    store.replace("numbers", spark.range(3))
    snapshot_df = store.read("numbers")
    assert store.replace("numbers", snapshot_df.filter("id > 0")) == 2
    assert collect_sorted_tuples(reopened(store).read("numbers")) == [(1,), (2,)]
    assert snapshot_df.count() == 3


def test_failed_write_rolls_back_tables_and_metadata(spark, store):
    store.replace("numbers", spark.range(2))
    with pytest.raises(PySparkException), store.transaction():
        store.append("numbers", spark.range(5))
        store.set_note("progress", 7)
        store.replace(
            "others", spark.range(9).filter(F.isnull(F.assert_true(F.col("id") < 8)))
        )
    for reader in (store, reopened(store)):
        assert (
            reader.read("numbers").count(),
            reader.note("progress"),
            reader.has("others"),
        ) == (2, None, False)


def test_uncommitted_changes_are_invisible_to_other_readers(spark, store):
    with store.transaction():
        store.replace("numbers", spark.range(2))
        assert store.has("numbers") and not reopened(store).has("numbers")
    assert reopened(store).version == 1


def test_stale_writer_fails_on_commit_conflict(store):
    stale_writer = reopened(store)
    store.set_note("progress", 1)
    with pytest.raises(FileExistsError):
        stale_writer.set_note("progress", 2)
    assert reopened(store).note("progress") == 1


def test_append_new_is_idempotent(spark, store):
    assert [store.append_new("numbers", spark.range(n), ["id"]) for n in (2, 3, 3)] == [
        2,
        1,
        0,
    ]
    assert (store.version, store.read("numbers").count()) == (2, 3)


def test_append_to_shallow_clone_leaves_source_unchanged(spark, store, tmp_path):
    source = Store(spark, write_tables(tmp_path / "dump", match_results=[result("1")]))
    mtimes_before = get_file_mtimes(source.root)
    store.start_from(source, "match_results").append(
        "match_results", make_df(spark, "match_results", [result("2")])
    )
    assert collect_sorted_tuples(
        reopened(store).start_from(source, "match_results").read("match_results"),
        "matchid",
    ) == [
        ("1",),
        ("2",),
    ]
    assert get_file_mtimes(source.root) == mtimes_before


def test_empty_overwrite_clears_only_target_partition(spark, store):
    df = spark.range(4).selectExpr("id", "id div 2 AS half")
    store.replace_slices("numbers", df, "half")
    store.replace_slices("numbers", df.limit(0), "half", [0])
    assert collect_sorted_tuples(reopened(store).read("numbers")) == [(2, 1), (3, 1)]


def test_reading_missing_table_raises(store):
    with pytest.raises(FileNotFoundError, match="match_results"):
        store.read("match_results")


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_uri,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert file_uri.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_temporary_steps_deletes_only_files_created_in_scope(spark):
    scratch_root = get_scratch_root(spark)
    existing_df = materialize(spark.range(3))
    mtimes_before = get_file_mtimes(scratch_root)
    with temporary_steps(spark):
        assert materialize(existing_df).count() == 3
    assert get_file_mtimes(scratch_root) == mtimes_before


def test_scratch_root_env_var_applies_only_in_local_mode(monkeypatch):
    def make_stub_session(master: str) -> SimpleNamespace:
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    monkeypatch.setenv(LOCAL_FOLDER_VARIABLE, "/scratch")
    assert get_scratch_root(make_stub_session("local[2]")) == "/scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_stub_session("yarn"))
    monkeypatch.delenv(LOCAL_FOLDER_VARIABLE)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_stub_session("local[2]"))


def test_staged_rows_are_upserted_by_key_on_commit(spark, store, tmp_path):
    store.replace(
        "names", spark.createDataFrame([(0, "a"), (1, "b")], "row_no long, key string")
    )
    updates_df = spark.createDataFrame(
        [(2, "b", 1), (3, "c", 1), (4, "c", 2)], "row_no long, key string, batch long"
    )
    commit_batch = store.stage("names", updates_df, "batch", key="key")
    assert collect_sorted_tuples(store.read("names")) == [(0, "a"), (1, "b")]
    for batch in 1, 2, 3:
        commit_batch(batch)
    clone = Store(spark, str(tmp_path / "copy")).start_from(reopened(store), "names")
    store.consolidate("names")
    assert (
        collect_sorted_tuples(clone.read("names"))
        == collect_sorted_tuples(store.read("names"))
        == [(0, "a"), (2, "b"), (4, "c")]
    )


def test_compaction_deletes_only_own_directories_and_is_idempotent(spark, store):
    reopened(store).append("numbers", spark.range(2, numPartitions=2))
    store = reopened(store)
    (existing_dir,) = store.folders("numbers")
    store.append("numbers", spark.range(3, numPartitions=3))
    assert consolidate_table(store, "numbers") == ("numbers", 5, 5, 1, 5)
    assert set(map(str, Path(store.root).glob("numbers/*"))) == {
        existing_dir,
        *store.folders("numbers"),
    }
    mtimes_before = get_file_mtimes(store.root)
    assert consolidate_table(reopened(store), "numbers") == ("numbers", 1, 5, 1, 5)
    assert get_file_mtimes(store.root) == mtimes_before


def test_failed_compaction_leaves_table_unchanged(spark, store):
    store.append("numbers", spark.range(2))
    reopened(store).set_note("another writer", 1)
    with pytest.raises(FileExistsError):
        consolidate_table(store, "numbers")
    assert collect_sorted_tuples(reopened(store).read("numbers")) == [(0,), (1,)]


def test_compaction_skips_large_files(spark, store):
    for n_rows in 20_000, 1, 1:
        store.append("numbers", spark.range(n_rows, numPartitions=1))
    large_file_dir = store.folders("numbers")[0]
    store.consolidate("numbers", file_bytes=50_000)
    assert (
        store.folders("numbers")[0],
        store.n_files("numbers"),
        store.read("numbers").count(),
    ) == (large_file_dir, 2, 20_002)


def test_repeated_appends_trigger_auto_compaction(spark, store, monkeypatch):
    monkeypatch.setattr("matchlake.sources.store.MOST_ADDITIONS", 3)
    for _ in range(7):
        store.append("numbers", spark.range(1))
    assert (len(store.folders("numbers")), store.read("numbers").count()) == (2, 7)
