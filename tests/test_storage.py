"""Test classification of live and orphaned files. Interrupted writes and their truncated files are simulated."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from matchlake.plans.storage import STATES, dead_folders, storage_summary, stored_files
from matchlake.sources.store import Store
from tests.support.compare import get_file_mtimes, collect_sorted_tuples
from tests.support.made_up import make_arrow_table, make_df, result


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return an empty store whose path requires URI escaping."""
    return Store(spark, str(tmp_path / "a store é=1"))


def get_data_file_sizes(root: str) -> dict[str, int]:
    return {
        str(file): file.stat().st_size
        for file in Path(root).rglob("[!.]*.parquet")
        if file.is_file()
    }


def test_each_data_file_is_counted_once_with_correct_state(spark, store, tmp_path):
    numbers_df = spark.range(6, numPartitions=2).selectExpr("id", "id % 3 AS batch")
    store.replace("numbers", spark.range(10, numPartitions=2))
    (replaced_dir,) = store.folders("numbers")
    store.replace("numbers", spark.range(4, numPartitions=1))
    commit_batch = store.stage("numbers", numbers_df, "batch")
    commit_batch(0)
    staging_dir = str(Path(store.folders("numbers")[1]).parent)
    store.replace_slices("sliced", numbers_df, "batch")
    old_partition_dir = store.folders("sliced")[1]
    store.replace_slices("sliced", numbers_df.filter("id = 1"), "batch", [1])

    failed_write_dir = Path(store.new_folder("first_write"))
    parquet_bytes = next(Path(replaced_dir).glob("*.parquet")).read_bytes()
    for task_dir, content in {
        "task_1": parquet_bytes,
        "_temporary/attempt_2/batch=1": parquet_bytes[:30],
    }.items():
        (failed_write_dir / "_temporary/0" / task_dir).mkdir(parents=True)
        (failed_write_dir / "_temporary/0" / task_dir / "part-0.parquet").write_bytes(
            content
        )
    mtimes_before = get_file_mtimes(store.root)
    sizes = get_data_file_sizes(store.root)

    assert collect_sorted_tuples(
        stored_files(spark, store.root), "path", "n_bytes"
    ) == sorted(sizes.items(), key=repr)
    orphaned_dirs = collect_sorted_tuples(
        dead_folders(spark, store.root).drop("modified")
    )
    assert [row[:4] for row in orphaned_dirs] == [
        ("first_write", "unfinished", f"{failed_write_dir}/_temporary", 5),
        ("numbers", "replaced", replaced_dir, 10),
        ("numbers", "unfinished", f"{staging_dir}/batch=1", 2),
        ("numbers", "unfinished", f"{staging_dir}/batch=2", 2),
        ("sliced", "replaced", old_partition_dir, 2),
    ]
    for _, _, path, _, n_files, n_bytes in orphaned_dirs:
        assert (n_files, n_bytes) == (
            len(get_data_file_sizes(path)),
            sum(get_data_file_sizes(path).values()),
        )
    assert get_file_mtimes(store.root) == mtimes_before

    def ignore_orphaned_dirs(parent_dir: str, names: list[str]) -> list[str]:
        return [
            name
            for name in names
            if any(f"{parent_dir}/{name}" == row[2] for row in orphaned_dirs)
        ]

    pruned_store = Store(
        spark,
        shutil.copytree(store.root, tmp_path / "pruned", ignore=ignore_orphaned_dirs),
    )
    for name in "numbers", "sliced":
        assert collect_sorted_tuples(pruned_store.read(name)) == collect_sorted_tuples(
            store.read(name)
        )


def test_leftover_temp_files_do_not_mark_live_directory_as_orphaned(spark, store):
    store.replace("numbers", spark.range(3, numPartitions=1))
    (live_dir,) = store.folders("numbers")
    attempt_dir = Path(live_dir, "_temporary/0/_temporary/attempt_1")
    attempt_dir.mkdir(parents=True)
    shutil.copy(next(Path(live_dir).glob("*.parquet")), attempt_dir)
    assert collect_sorted_tuples(dead_folders(spark, store.root), "state", "path") == [
        ("unfinished", f"{live_dir}/_temporary")
    ]
    assert ("live", 3) in collect_sorted_tuples(
        storage_summary(spark, store.root, ["numbers"]), "state", "n_rows"
    )


def test_parquet_dump_is_live_until_replaced_by_commit(spark, store, tmp_path):
    def count_rows_by_state(root: str) -> list[int]:
        summary = dict(
            collect_sorted_tuples(
                storage_summary(spark, root, ["match_results"]), "state", "n_rows"
            )
        )
        return [summary[state] for state in STATES]

    assert count_rows_by_state(store.root) == [0, 0, 0]
    Path(store.root).mkdir()
    pq.write_table(
        make_arrow_table("match_results", [result()] * 3),
        f"{store.root}/match_results.parquet",
    )
    spark.range(1).write.parquet(f"{store.new_folder('model')}/data")
    assert count_rows_by_state(store.root) == [3, 0, 0]
    store.append("match_results", make_df(spark, "match_results", [result()]))
    assert count_rows_by_state(store.root) == [4, 0, 0]

    clone = Store(spark, str(tmp_path / "borrower")).start_from(store, "match_results")
    for target_store in store, clone:
        target_store.replace(
            "match_results", target_store.read("match_results").distinct()
        )
    assert (count_rows_by_state(store.root), count_rows_by_state(clone.root)) == (
        [1, 4, 0],
        [1, 0, 0],
    )
    assert set(
        collect_sorted_tuples(dead_folders(spark, store.root), "table_name")
    ) == {("match_results",)}
