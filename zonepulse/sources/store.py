"""Versioned Parquet tables with atomic updates for incremental and streaming jobs.

Plain Parquet has no upsert. A transaction writes only the affected partitions to new directories, then
commits a small versioned manifest that maps every partition to its current directory. A job that fails
before the commit leaves the tables unchanged. The manifest also stores progress markers, such as the last
batch applied, so data and progress stay consistent. A store supports only one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonepulse.operators.frames import create_small_df
from zonepulse.sources import files

# Supported partition granularities, mapped to SQL that truncates a timestamp to the first day of its period.
PARTITION_PERIOD_EXPRS = {
    "month": "trunc(date({}), 'month')",
    "week": "trunc(date({}), 'week')",
    "day": "date({})",
}


@dataclass(frozen=True)
class StoredTable:
    """A table definition. Partitions are named `<group>_<period>`, or after whichever of the two is defined.

    `group` is a SQL expression, and the period is derived from `time_column`.
    """

    name: str
    schema: str
    time_column: str | None = None
    group: str | None = None


class Snapshot:
    """A view of a store's tables and progress markers at a specific version."""

    def __init__(self, store: "TableStore", version: int):
        self.store = store
        self.version = version
        manifest = (
            json.loads(files.read_text(store.spark, store.manifest_path(version)))
            if version
            else {}
        )
        self.period: str = manifest.get("period", store.period)
        self.marks: dict = manifest.get("marks", {})
        self._folders: dict[str, dict[str, str]] = manifest.get("folders", {})

    def partition_of(self, table: StoredTable) -> Column:
        """Return a column expression for each row's partition name."""
        period = table.time_column and PARTITION_PERIOD_EXPRS[self.period].format(
            table.time_column
        )
        key_cols = [F.expr(expr) for expr in (table.group, period) if expr] or [
            F.lit("whole")
        ]
        return F.concat_ws("_", *key_cols) if len(key_cols) > 1 else key_cols[0]

    def partitions(self, table: StoredTable) -> list[str]:
        return sorted(self._folders.get(table.name, {}))

    def read(
        self, table: StoredTable, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a table or a subset of its partitions. A table that was never written reads as empty."""
        partition_dirs = self._folders.get(table.name, {})
        selected_partitions = (
            partition_dirs if partitions is None else partition_dirs.keys() & partitions
        )
        return self._scan(
            table,
            [partition_dirs[partition] for partition in sorted(selected_partitions)],
        )

    def _scan(self, table: StoredTable, dirs: list[str]) -> DataFrame:
        spark = self.store.spark
        if not dirs:
            return create_small_df(spark, [], table.schema)
        return spark.read.schema(table.schema).parquet(
            *(files.join(self.store.root, name) for name in dirs)
        )


class Transaction(Snapshot):
    """The uncommitted next version of a store. Reads see the transaction's own writes."""

    def overwrite(
        self, table: StoredTable, df: DataFrame, partitions: Iterable[str] = ()
    ) -> list[str]:
        """Drop `partitions` and overwrite every partition present in `df`. Return the partitions written."""
        written_dirs = self._write(table, df)
        self.drop(table, partitions)
        self._folders.setdefault(table.name, {}).update(written_dirs)
        return sorted(written_dirs)

    def drop(self, table: StoredTable, partitions: Iterable[str]) -> None:
        for partition in partitions:
            self._folders.get(table.name, {}).pop(partition, None)

    def stage(self, table: StoredTable, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Materialize `df` in the table's layout without adding it to the table. Return it with its partition names."""
        written_dirs = self._write(table, df)
        return self._scan(table, list(written_dirs.values())), sorted(written_dirs)

    def merge(
        self, table: StoredTable, df: DataFrame, merge_fn: Callable[..., DataFrame]
    ) -> list[str]:
        """Replace each partition present in `df` with `merge_fn(existing_df, new_df)`. Return the affected partitions.

        `df` is computed only once. Rows in new partitions are stored as is, bypassing `merge_fn`.
        """
        new_dirs = self._write(table, df)
        partition_dirs = self._folders.setdefault(table.name, {})
        overlapping_partitions = sorted(new_dirs.keys() & partition_dirs.keys())
        partition_dirs.update(
            {
                partition: new_dirs[partition]
                for partition in new_dirs.keys() - overlapping_partitions
            }
        )
        if overlapping_partitions:
            new_df = self._scan(
                table, [new_dirs[partition] for partition in overlapping_partitions]
            )
            self.overwrite(
                table,
                merge_fn(self.read(table, overlapping_partitions), new_df),
                overlapping_partitions,
            )
        return sorted(new_dirs)

    def _write(self, table: StoredTable, df: DataFrame) -> dict[str, str]:
        relative_dir = files.join(self.store.new_folder(table), "rows")
        path = files.join(self.store.root, relative_dir)
        columns = StructType.fromDDL(table.schema).names
        # Rebalance by partition to avoid writing one file per task per partition. Large partitions are still split.
        rebalanced_df = df.select(
            *columns, self.partition_of(table).alias("part")
        ).hint("rebalance", "part")
        rebalanced_df.write.parquet(path, partitionBy="part")
        dir_names = map(
            files.name_of, files.matches(self.store.spark, files.join(path, "part=*"))
        )
        return {
            name.removeprefix("part="): files.join(relative_dir, name)
            for name in dir_names
        }

    def manifest(self) -> str:
        return json.dumps(
            {"period": self.period, "marks": self.marks, "folders": self._folders},
            sort_keys=True,
        )


class TableStore:
    """A set of versioned tables under one root directory.

    `period` is the partition granularity and is fixed by the first commit. Monthly partitions suit monthly
    loads; weekly or daily partitions reduce write amplification for small, frequent batches.

    Directories written by this instance are deleted once unreferenced for more than `keep_versions` versions,
    giving readers of older snapshots time to finish. Directories from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: str = "month",
        keep_versions: int = 24,
    ):
        self.spark = spark
        self.root = root
        self.period = period
        self._keep_versions = keep_versions
        self._own_folders: dict[str, files.TempDirectory] = {}
        self._last_used: dict[str, int] = {}

    def manifest_path(self, version: int) -> str:
        return files.join(self.root, "versions", f"{version:010d}.json")

    def latest_version(self) -> int:
        """Find the latest version by binary search. Versions are contiguous from 1, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self.manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        return Snapshot(self, self.latest_version() if version is None else version)

    def read(self, table: StoredTable) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Yield a transaction and commit its changes as one new version. Nothing is committed if the block fails."""
        txn = Transaction(self, self.latest_version())
        old_manifest = txn.manifest()
        yield txn
        new_manifest = txn.manifest()
        if new_manifest != old_manifest:
            files.write_text(
                self.spark,
                self.manifest_path(txn.version + 1),
                new_manifest,
                replace=False,
            )
            self._expire(txn.version + 1, new_manifest)

    def new_folder(self, table: StoredTable) -> str:
        """Create a directory for a single write and return its path relative to the store root."""
        write_dir = files.TempDirectory(
            self.spark, files.join(self.root, table.name), "write"
        )
        relative_dir = files.join(table.name, files.name_of(write_dir.path))
        self._own_folders[relative_dir] = write_dir
        return relative_dir

    def _expire(self, version: int, manifest: str) -> None:
        for relative_dir in list(self._own_folders):
            if relative_dir in manifest or relative_dir not in self._last_used:
                self._last_used[relative_dir] = version
            elif version - self._last_used[relative_dir] > self._keep_versions:
                self._own_folders.pop(relative_dir).remove()
                del self._last_used[relative_dir]
