"""A directory of Parquet tables with atomic multi-table commits.

Every write goes to a new directory, ``<root>/<table>/<random name>``, and becomes visible once a small JSON
commit file in ``<root>/_commits`` references it. The latest commit describes the whole store, including each
job's progress metadata. As a result, a failed run leaves the previous tables readable, progress is committed
atomically with the data, and no file is ever overwritten. Assumes a single writer and a file system with
atomic renames.

A table that is not in any commit is read from ``<root>/<table>.parquet``, so any directory of exported
tables can be opened as a store.
"""

import copy
import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count, groupby
from posixpath import basename, dirname
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake.operators.joins import anti_join
from matchlake.operators.rows import keep_last
from matchlake.schemas import SCHEMAS
from matchlake.sources.files import HadoopFileSystem
from matchlake.sources.scratch import observe_metrics

TARGET_FILE_BYTES = 128 << 20

# Compact a table after this many appends to keep commit files small and scans fast.
MOST_ADDITIONS = 32
# Tiered compaction: once a partition has this many directories in one tier, merge them into one in the next tier.
FOLDERS_PER_TIER = 8

COMMITS_DIR = "_commits"


class Store:
    """A snapshot of a directory's tables taken when it is opened, plus any changes made through this instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)
        self._in_transaction = False
        self._written: list[tuple[str, str]] = []
        self._state: dict[str, Any] = {"version": 0, "tables": {}, "notes": {}}
        if latest_commit := self._files.last_name(f"{self.root}/{COMMITS_DIR}/*.json"):
            self._state = json.loads(
                self._files.read_text(f"{self.root}/{COMMITS_DIR}/{latest_commit}")
            )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    def has(self, name: str) -> bool:
        return bool(self._parts(name))

    def folders(self, name: str) -> list[str]:
        """Return the table's current data directories. Its other directories are obsolete and may be expired."""
        return list(map(self._path, self._parts(name)))

    def n_files(self, name: str) -> int:
        """Return the number of Parquet files in the current version of a table."""
        return sum(len(self._files.parquet_sizes(path)) for path in self.folders(name))

    def additions(self, name: str) -> int:
        """Return the number of appends since the table was last replaced or compacted."""
        return self._entry(name).get("additions", 0)

    def read(
        self, name: str, partition_values: Collection[Any] | None = None
    ) -> DataFrame:
        """Read a snapshot of a table with its declared schema, falling back to the schema it was written with.

        For a partitioned table, pass ``partition_values`` to read only those partitions.
        """
        paths, metadata = self.folders(name), self._entry(name)
        if not (metadata or paths):
            raise FileNotFoundError(f"there is no table {name!r} in {self.root}")
        if partition_values is not None:
            selected_values = set(map(str, partition_values))
            paths = [
                path for path in paths if path.rpartition("=")[2] in selected_values
            ]
        if key := metadata.get("superseded_by"):
            n_base = len(paths) - metadata["additions"]
            base_df, updates_df = (
                self._reader(name).parquet(*group)
                for group in (paths[:n_base], paths[n_base:])
            )
            return anti_join(base_df, updates_df, key).unionByName(
                keep_last(updates_df, [key], ["row_no"])
            )
        if not (metadata.get("sliced") and paths):
            return self._reader(name).parquet(*paths)
        dfs = [
            self._reader(name).option("basePath", base_path).parquet(*partition_paths)
            for base_path, partition_paths in groupby(sorted(paths), dirname)
        ]
        return reduce(DataFrame.unionByName, dfs)

    def new_folder(self, name: str) -> str:
        """Return a unique path in the store, for use by non-table data."""
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def note(self, key: str) -> Any:
        """Return the job metadata stored under ``key``, or None if unset."""
        return self._state["notes"].get(key)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes atomically, rolling back on error. Nested transactions join the outer one."""
        if self._in_transaction:
            yield
            return
        previous_state, self._in_transaction = copy.deepcopy(self._state), True
        try:
            yield
            if self._state != previous_state:
                self._state["version"] += 1
                self._files.create_text(
                    f"{self.root}/{COMMITS_DIR}/{self.version:012d}.json",
                    json.dumps(self._state),
                )
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._in_transaction = False

    def set_note(self, key: str, value: Any) -> None:
        with self.transaction():
            self._state["notes"][key] = value

    def replace(self, name: str, df: DataFrame) -> int:
        """Replace the table's contents and return the row count. ``df`` may be derived from the table itself."""
        df, observation = observe_metrics(df, n=F.count("*"))
        self._list(name, df.schema, [self._write(name, df)])
        return observation.get["n"]

    def append(self, name: str, df: DataFrame) -> int:
        """Append rows, leaving existing rows in place, and return the number appended."""
        df, observation = observe_metrics(df, n=F.count("*"))
        part = self._write(name, df)
        if observation.get["n"] or not self.has(name):
            self._add(name, df.schema, part)
        return observation.get["n"]

    def append_new(self, name: str, df: DataFrame, keys: list[str]) -> int:
        """Append only rows whose keys are not yet in the table, making the write idempotent."""
        return self.append(
            name, anti_join(df, self.read(name), keys) if self.has(name) else df
        )

    def stage(
        self, name: str, df: DataFrame, partition_col: str, key: str | None = None
    ) -> Callable[[Any], None]:
        """Stage all partitions in one job and return a function that adds the partition for a given value to the table.

        The partition column is not stored. With a ``key``, rows are upserted: they supersede base rows with the same
        key, and appended ones with a lower ``row_no``. Updates are merged on read, so each writes only its own rows.
        """
        write_dir = self._write(name, df, partition_col)
        staged_partitions = set(
            self._files.names(f"{self.root}/{write_dir}/{partition_col}=*")
        )

        def add_partition(value: Any) -> None:
            if (partition := f"{partition_col}={value}") in staged_partitions:
                self._add(
                    name, df.drop(partition_col).schema, f"{write_dir}/{partition}", key
                )

        return add_partition

    def consolidate(self, name: str, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact a table's appends into files of about ``file_bytes``, without changing its rows.

        Directories whose files already average at least half that size are skipped, unless there are upserts to merge.
        """
        if not self.additions(name):
            return
        upsert_key = self._entry(name)["superseded_by"]
        file_sizes = {
            part: self._files.parquet_sizes(self._path(part))
            for part in self._parts(name)
        }
        to_merge = [
            part
            for part, sizes in file_sizes.items()
            if upsert_key or 2 * sum(sizes) < file_bytes * len(sizes)
        ]
        df = (
            self.read(name)
            if upsert_key
            else self._reader(name).parquet(*map(self._path, to_merge))
        )
        n_files = math.ceil(
            sum(sum(file_sizes[part]) for part in to_merge) / file_bytes
        )
        merged = [self._write(name, df.repartition(n_files))] if to_merge else []
        self._list(
            name,
            df.schema,
            [part for part in file_sizes if part not in to_merge] + merged,
        )

    def free_replaced(self) -> None:
        """Delete directories written by this instance that the latest commit no longer references.

        Previously read DataFrames may still depend on them. Data written by earlier runs is never deleted here.
        """
        if self._in_transaction:
            raise RuntimeError(
                "folders are still in force until the transaction is committed"
            )
        for name, write_dir in list(self._written):
            if not any(
                write_dir in (part, dirname(part)) for part in self._parts(name)
            ):
                self._files.remove(self._path(write_dir))
                self._written.remove((name, write_dir))

    def replace_slices(
        self,
        name: str,
        df: DataFrame,
        partition_col: str,
        values: Collection[Any] | None = None,
    ) -> None:
        """Overwrite a partitioned table. Given ``values``, replace only those partitions and the ones in ``df``."""
        write_dir = self._write(name, df, partition_col)
        new_partitions = self._files.names(f"{self.root}/{write_dir}/{partition_col}=*")
        replaced = {
            *new_partitions,
            *(f"{partition_col}={value}" for value in values or ()),
        }
        retained = (
            []
            if values is None
            else [part for part in self._parts(name) if basename(part) not in replaced]
        )
        self._list(
            name,
            df.schema,
            retained + [f"{write_dir}/{subdir}" for subdir in new_partitions],
            sliced=True,
        )

    def append_slices(self, name: str, df: DataFrame, partition_col: str) -> None:
        """Append rows partitioned by a column, so that ``read`` can prune partitions.

        Uses tiered compaction: both the directory count and the write amplification are logarithmic in the number
        of appends to a partition.
        """
        schema, tiers = df.schema, dict(
            zip(self._parts(name), self._entry(name).get("tiers", ()), strict=True)
        )
        for tier in count():
            write_dir = self._write(
                name,
                df.withColumn("slice", F.col(partition_col)).hint("rebalance", "slice"),
                "slice",
            )
            tiers |= {
                f"{write_dir}/{subdir}": tier
                for subdir in self._files.names(f"{self.root}/{write_dir}/slice=*")
            }
            dir_counts = Counter(
                (basename(part), level) for part, level in tiers.items()
            )
            to_merge = [
                part
                for part, level in tiers.items()
                if dir_counts[basename(part), level] >= FOLDERS_PER_TIER
            ]
            if not to_merge:
                break
            df = self._reader(name).parquet(*map(self._path, to_merge))
            tiers = {
                part: level for part, level in tiers.items() if part not in to_merge
            }
        self._list(name, schema, list(tiers), tiers=list(tiers.values()))

    def start_from(self, source: "Store", *names: str) -> "Store":
        """Shallow-clone the named tables from another store, skipping any that already exist.

        Data files are immutable, so the clone references the source's files instead of copying them.
        """
        with self.transaction():
            for name in names:
                if not self.has(name):
                    paths = [
                        path if ":/" in path else source._files.absolute(path)
                        for path in source.folders(name)
                    ]
                    layout = {
                        key: value
                        for key, value in source._entry(name).items()
                        if key not in ("schema", "parts")
                    }
                    self._list(name, source.read(name).schema, paths, **layout)
        return self

    def _entry(self, name: str) -> dict[str, Any]:
        return self._state["tables"].get(name, {})

    def _path(self, part: str) -> str:
        return part if ":/" in part else f"{self.root}/{part}"

    def _reader(self, name: str) -> DataFrameReader:
        return self.spark.read.schema(
            SCHEMAS.get(name) or StructType.fromJson(self._entry(name)["schema"])
        )

    def _parts(self, name: str) -> list[str]:
        if name in self._state["tables"]:
            return self._state["tables"][name]["parts"]
        return (
            [f"{name}.parquet"]
            if name in SCHEMAS and self._files.exists(f"{self.root}/{name}.parquet")
            else []
        )

    def _write(self, name: str, df: DataFrame, partition_col: str | None = None) -> str:
        path = self.new_folder(name)
        df.write.parquet(path, partitionBy=partition_col)
        self._written.append((name, write_dir := path.removeprefix(f"{self.root}/")))
        return write_dir

    def _add(
        self, name: str, schema: StructType, part: str, key: str | None = None
    ) -> None:
        with self.transaction():
            if (
                self.additions(name) >= MOST_ADDITIONS
                or self._entry(name).get("superseded_by") != key
            ):
                self.consolidate(name)
            self._list(
                name,
                schema,
                [*self._parts(name), part],
                additions=self.additions(name) + 1,
                superseded_by=key,
            )

    def _list(
        self, name: str, schema: StructType, parts: list[str], **layout: Any
    ) -> None:
        with self.transaction():
            self._state["tables"][name] = {
                "schema": schema.jsonValue(),
                "parts": parts,
                **layout,
            }
