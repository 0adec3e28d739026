"""Transactional Parquet table store for state that persists between job runs.

Spark writes every change to new directories, then a small commit file lists the directories that make up each table.
A failed run therefore leaves the store unchanged, and multiple tables are committed atomically with their metadata
("marks"), such as a watermark or batch number. Files are never overwritten or deleted: `unused_folders` lists
what a storage lifecycle rule may reclaim. A store supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructType

from meterflow.functions.clock import to_local_date, local_date, in_time_range
from meterflow.functions.numbers import total
from meterflow.functions.sql import holds, named
from meterflow.sources.files import Folder
from meterflow.sources.scratch import checkpoint_dataframe, new_scratch_path

_COMMITS_DIR = "commits"
_PARTITION_COLUMN = "_period"
_UNPARTITIONED_LABEL = "all"


@dataclass(frozen=True)
class Table:
    """Definition of a stored table.

    `keys` identify a row for upserts. `time` is the date or timestamp column used for partitioning; it must be non-null
    and immutable for a given key. Partitions are UTC days, or months if `monthly` is set. Set `sorted_by` for tables
    filtered on a column other than `time`, so that Parquet statistics enable data skipping.
    """

    name: str
    keys: tuple[str, ...] = ()
    time: str | None = None
    monthly: bool = False
    sorted_by: str | None = None

    def label_length(self) -> int:
        """Return the length of the ISO date prefix used as the partition label."""
        return len("2025-01" if self.monthly else "2025-01-31")


class _Write(NamedTuple):
    table: Table
    rows: DataFrame
    replaced: Collection[str]
    # True if the rows were read directly from the table's partitions, so no task spans many days.
    is_grouped: bool = False


class Store:
    """A directory of tables with atomic multi-table commits.

    The first commit permanently records the source `data_dir`.
    """

    def __init__(self, spark: SparkSession, root: str, data_dir: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._commits = Folder(spark, f"{self.root}/{_COMMITS_DIR}")
        versions = [name for name in self._commits.names() if name.endswith(".json")]
        self._version = int(versions[-1].removesuffix(".json")) if versions else 0
        initial_state = {"data_dir": data_dir, "tables": {}, "marks": {}}
        self._state = (
            json.loads(self._commits.read_text(versions[-1]))
            if versions
            else initial_state
        )

    @staticmethod
    def lies_in(folder: Folder) -> bool:
        """Return whether the directory is the root of a store."""
        return folder.holds(_COMMITS_DIR)

    @property
    def data_dir(self) -> str | None:
        """The source data directory, used for tables that are not in the store."""
        return self._state.get("data_dir")

    def has(self, table: Table) -> bool:
        """Return whether the table exists in the store."""
        return table.name in self._state["tables"]

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a metadata value as of the latest commit."""
        return self._state["marks"].get(name, default)

    def partitions(
        self, table: Table, start: datetime | None = None, end: datetime | None = None
    ) -> list[str]:
        """List the partitions that overlap the inclusive range [`start`, `end`], oldest first."""
        length = table.label_length()
        first, last = (
            bound and local_date(bound, "UTC").isoformat()[:length]
            for bound in (start, end)
        )
        return sorted(
            label
            for label in self._folders(table)
            if (first or label) <= label <= (last or label)
        )

    def partitions_of(self, table: Table, rows: DataFrame) -> list[str]:
        """List the existing partitions that `rows` map to."""
        if table.time is None or not self._folders(table):
            return self.partitions(table)
        labels = (
            rows.selectExpr(_partition_label_expr(table, _day(table, rows)))
            .distinct()
            .collect()
        )
        return sorted(self._folders(table).keys() & {label for (label,) in labels})

    def read(
        self,
        table: Table,
        partitions: Collection[str] | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table or selected partitions. A missing table reads as empty with the schema of `like`, if given."""
        if not self.has(table):
            if like is None:
                raise LookupError(f"{self.root} holds no table {table.name}")
            return like.limit(0)
        folders = self._folders(table)
        labels = folders if partitions is None else partitions
        paths = [
            f"{self.root}/{folder}" for label in labels for folder in folders[label]
        ]
        df = self.spark.read.schema(
            StructType.fromJson(self._state["tables"][table.name]["schema"])
        ).parquet(*paths)
        return df if paths else df.limit(0)

    def read_range(
        self,
        table: Table,
        start: datetime | None,
        end: datetime | None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read the rows in [`start`, `end`) with partition pruning."""
        return self.read(table, self.partitions(table, start, end), like).where(
            in_time_range(table.time, start, end)
        )

    def read_near(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read only the partitions that `rows` map to."""
        return self.read(table, self.partitions_of(table, rows), like=rows)

    def unseen(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the rows whose keys are not yet in the table."""
        return (
            _anti_join_on_keys(rows, self.read_near(table, rows), table.keys)
            if self.has(table)
            else rows
        )

    def unused_folders(self) -> list[str]:
        """List directories orphaned by overwrites or uncommitted runs. Call only while no job is writing."""
        unused = []
        for name in Folder(self.spark, f"{self.root}/tables").names():
            used = {
                folder
                for folders in self._folders(Table(name)).values()
                for folder in folders
            }
            for write_id in Folder(self.spark, f"{self.root}/tables/{name}").names():
                folder = f"tables/{name}/{write_id}"
                unused += [
                    path
                    for path in self._partition_folders(folder).values() or [folder]
                    if path not in used
                ]
        return [f"{self.root}/{folder}" for folder in unused]

    def save(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return the committed table."""
        with self.change() as change:
            change.replace(table, rows)
        return self.read(table)

    def scattered(
        self, table: Table, max_writes: int, until: datetime | None = None
    ) -> list[str]:
        """List fragmented partitions up to `until`: those with files from more than `max_writes` writes."""
        return [
            label
            for label in self.partitions(table, None, until)
            if len(self._folders(table)[label]) > max_writes
        ]

    def compact(
        self, table: Table, until: datetime | None = None, max_writes: int = 1
    ) -> None:
        """Compact partitions up to `until` with files from more than `max_writes` writes. The data is unchanged."""
        if fragmented := self.scattered(table, max_writes, until):
            with self.change() as change:
                change.replace(table, self.read(table, fragmented), fragmented)

    @contextmanager
    def change(
        self, verify: Callable[[Store], None] | None = None
    ) -> Iterator[Transaction]:
        """Open a transaction that commits writes and metadata atomically. Reads inside it see the previous commit.

        `verify` receives a preview of the post-commit store and can abort the commit by raising.
        """
        change = Transaction(self)
        yield change
        writes = list(change.writes.values())
        with ThreadPoolExecutor() as pool:
            # Each thread gets its own copy of the caller's job properties.
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self._write), write)
                for write in writes
            ]
        state = copy.deepcopy(self._state)
        for write, future in zip(writes, futures):
            entry = state["tables"].setdefault(write.table.name, {"partitions": {}})
            manifest = {
                label: folders
                for label, folders in entry["partitions"].items()
                if label not in write.replaced
            }
            for label, folder in future.result().items():
                manifest.setdefault(label, []).append(folder)
            entry.update(schema=write.rows.schema.jsonValue(), partitions=manifest)
        state["marks"].update(change.marks)
        if verify:
            preview = copy.copy(self)
            preview._state = state
            verify(preview)
        self._commits.publish_text(f"{self._version + 1:012d}.json", json.dumps(state))
        self._version, self._state = self._version + 1, state

    def _write(self, write: _Write) -> dict[str, str]:
        folder = f"tables/{write.table.name}/{uuid4().hex}"
        if write.table.time is None:
            write.rows.write.parquet(f"{self.root}/{folder}")
            return {_UNPARTITIONED_LABEL: folder}
        day_expr = _day(write.table, write.rows)
        df = write.rows.selectExpr(
            "*",
            f"{day_expr} AS _day",
            f"{_partition_label_expr(write.table, day_expr)} AS {_PARTITION_COLUMN}",
        )
        if write.table.sorted_by:
            sort_cols = (_PARTITION_COLUMN, write.table.sorted_by)
            df = (
                df if write.is_grouped else df.repartitionByRange(*sort_cols)
            ).sortWithinPartitions(*sort_cols)
        elif not write.is_grouped:
            # Rebalance to avoid small files; otherwise every task would write a file to every partition.
            df = df.hint("rebalance", "_day")
        df.drop("_day").write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.root}/{folder}"
        )
        return self._partition_folders(folder)

    def _partition_folders(self, folder: str) -> dict[str, str]:
        names = Folder(self.spark, f"{self.root}/{folder}").names()
        return {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _folders(self, table: Table) -> dict[str, list[str]]:
        return self._state["tables"].get(table.name, {}).get("partitions", {})


class Transaction:
    """Staged writes (at most one per table) and metadata updates for a single commit."""

    def __init__(self, store: Store):
        self.store = store
        self.writes: dict[str, _Write] = {}
        self.marks: dict[str, Any] = {}

    def replace(
        self, table: Table, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the given partitions with `rows`, or the whole table if `partitions` is None."""
        if table.name in self.writes:
            raise ValueError(f"{table.name} is written twice in one commit")
        replaced = self.store.partitions(table) if partitions is None else partitions
        self.writes[table.name] = _Write(table, rows, replaced)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows, merging schemas. Columns missing from either side are filled with nulls."""
        self.replace(
            table,
            self.store.read(table, (), like=rows).unionByName(
                rows, allowMissingColumns=True
            ),
            (),
        )

    def append_unseen(self, table: Table, rows: DataFrame) -> None:
        """Append only the rows whose keys are not yet in the table."""
        self.append(table, self.store.unseen(table, self._reusable(table, rows)))

    def replace_where(
        self, table: Table, rows: DataFrame, condition: str, partitions: Collection[str]
    ) -> None:
        """Replace the stored rows that match `condition`. All matching rows must be within `partitions`."""
        retained_df = self.store.read(table, partitions, like=rows).where(
            f"NOT {holds(condition)}"
        )
        self.replace(table, retained_df.unionByName(rows), partitions)

    def replace_range(
        self,
        table: Table,
        rows: DataFrame,
        start: datetime | None,
        end: datetime | None,
    ) -> None:
        """Replace all stored rows in [`start`, `end`) with `rows`."""
        self.replace_where(
            table,
            rows,
            in_time_range(table.time, start, end),
            self.store.partitions(table, start, end),
        )

    def delete(
        self,
        table: Table,
        condition: str,
        partitions: Collection[str],
        dropped: Collection[str] = (),
    ) -> None:
        """Delete matching rows from `partitions` without a shuffle, and remove `dropped` partitions without a scan."""
        retained_df = self.store.read(table, partitions).where(
            f"NOT {holds(condition)}"
        )
        self.replace(table, retained_df, {*partitions, *dropped})
        self.writes[table.name] = self.writes[table.name]._replace(is_grouped=True)

    def delete_before(self, table: Table, cutoff: datetime) -> None:
        """Delete rows older than `cutoff`. Only the partition containing the cutoff is rewritten."""
        if expired := self.store.partitions(table, None, cutoff):
            end = (
                local_date(cutoff, "UTC")
                if _has_date_time_type(table, self.store.read(table, ()))
                else cutoff
            )
            self.delete(
                table,
                in_time_range(table.time, None, end),
                self.store.partitions(table, cutoff, cutoff),
                expired,
            )

    def expire(self, table: Table, retention_days: int, now: datetime) -> None:
        """Delete rows older than `retention_days`; 0 truncates the table and a negative value is a no-op."""
        if retention_days == 0 and self.store.has(table):
            self.replace(table, self.store.read(table, ()))
        elif retention_days > 0:
            self.delete_before(table, now - timedelta(days=retention_days))

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Insert rows, replacing stored rows with the same keys. Only affected partitions are rewritten."""
        if not self.store.has(table):
            return self.replace(table, rows)
        rows = checkpoint_dataframe(rows)
        partitions = self.store.partitions_of(table, rows)
        retained_df = _anti_join_on_keys(
            self.store.read(table, partitions), rows, table.keys
        )
        return self.replace(
            table, retained_df.unionByName(rows, allowMissingColumns=True), partitions
        )

    def accumulate(self, table: Table, rows: DataFrame) -> None:
        """Merge rows into the stored counters by summing every non-key column per key."""
        rows = self._reusable(table, rows)
        partitions = self.store.partitions_of(table, rows)
        sum_exprs = {
            name: total(name, data_type)
            for name, data_type in rows.dtypes
            if name not in table.keys
        }
        combined_df = self.store.read(table, partitions, like=rows).unionByName(rows)
        self.replace(
            table, combined_df.groupBy(*table.keys).agg(*named(**sum_exprs)), partitions
        )

    def _reusable(self, table: Table, rows: DataFrame) -> DataFrame:
        """Checkpoint rows that would otherwise be computed twice: for the partition lookup and for the write."""
        return (
            checkpoint_dataframe(rows) if table.time and self.store.has(table) else rows
        )


def _has_date_time_type(table: Table, rows: DataFrame) -> bool:
    return isinstance(rows.schema[table.time].dataType, DateType)


def _day(table: Table, rows: DataFrame) -> str:
    """Return a SQL expression for the UTC date of the table's time column."""
    return table.time if _has_date_time_type(table, rows) else to_local_date(table.time)


def _partition_label_expr(table: Table, day_expr: str) -> str:
    return f"left(string({day_expr}), {table.label_length()})"


def _anti_join_on_keys(
    rows: DataFrame, other_df: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Return the rows whose keys are not in `other_df`, using null-safe equality."""
    if not keys:
        raise ValueError("the table declares no keys")
    keys_df = other_df.selectExpr(*(f"{key} AS _taken_{key}" for key in keys))
    return rows.join(
        keys_df,
        [rows[key].eqNullSafe(keys_df[f"_taken_{key}"]) for key in keys],
        "left_anti",
    )


def open_store(spark: SparkSession, data_dir: str, store_dir: str | None) -> Store:
    """Open the store at `store_dir`, or a new store in shared scratch space if it is None."""
    root = new_scratch_path(spark, "store") if store_dir is None else store_dir
    store = Store(spark, root, Folder(spark, data_dir).full_path())
    if store.data_dir == Folder(spark, root).full_path():
        raise ValueError(
            "a store cannot share the folder of the data that it is started from"
        )
    return store
