"""Atomic transactions over a set of Parquet tables.

Parquet directories cannot be updated in place, and overwriting one breaks its readers. Every write
therefore goes to a new directory, and a small versioned manifest lists the directories of each table::

    <root>/_manifests/0000000002.json
    <root>/dim_genre/write=<id>/part-*.parquet
    <root>/dim_song/write=<id>/bucket=3/part-*.parquet
    <root>/fact_play_history/write=<id>/month_key=202506/part-*.parquet

A table consists of exactly the rows in those directories. The path suffix after the write ID, such as ``bucket=3``,
is a *partition*, and a job updates rows by rewriting their partitions (copy-on-write).

Committed directories are never modified or deleted. A store supports only one writer job at a time.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.files import Folder
from playmart.functions.dates import month_key
from playmart.operators.skipping import prune_by_days
from playmart.sources import databases, external
from playmart.sources.table import DAY_KEY, MONTH_KEY, Table

log = logging.getLogger(__name__)

BUCKETS_SETTING = "spark.playmart.buckets"
"""Config key for the bucket count of new bucketed tables. Defaults to the cluster's default parallelism."""

COMPRESSION = "zstd"
"""Stored tables are written once and retained, so they use a codec that compresses better than Spark's default."""


@dataclass
class _ManifestEntry:
    """A table's schema, layout and data directories, as recorded in the manifest."""

    columns: dict[str, str]
    dated_by: str | None
    sorted_by: str | None
    split_by: str | None
    bucketed_by: list[str]
    buckets: int
    daily: bool = False
    folders: list[str] = field(default_factory=list)

    @property
    def table(self) -> Table:
        layout = {
            name: getattr(self, name)
            for name in ("dated_by", "daily", "sorted_by", "split_by", "buckets")
        }
        return Table(
            "rows", self.columns, bucketed_by=tuple(self.bucketed_by), **layout
        )

    def within(self, partitions: Collection[str] | None) -> list[str]:
        """Return the directories of the given partitions, or all directories if ``partitions`` is ``None``."""
        return [
            folder
            for folder in self.folders
            if partitions is None or _partition_of(folder) in partitions
        ]


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _partition_of(folder: str) -> str:
    return folder.partition("/")[2]


def month_of(path: str) -> int:
    """Parse the month (``yyyyMM``) from a directory or partition path of a month-partitioned table."""
    return int(path.rpartition("=")[2])


def month_partitions(months: Collection[int]) -> set[str]:
    """Return the partition names for the given months (``yyyyMM``)."""
    return {f"{MONTH_KEY}={month}" for month in months}


class Snapshot(Mapping[str, DataFrame]):
    """A committed version of a store. It remains readable after later commits.

    Attributes:
        version: The manifest version, or 0 for a store with no commits.
        marks: Progress markers committed with the tables, such as a stream's last batch ID.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int, manifest: dict
    ) -> None:
        self.spark = spark
        self.root = root
        self.version = version
        self.marks: dict[str, int | str | list[str]] = manifest.get("marks", {})
        self._entries = {
            name: _ManifestEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.read_folders(name, self.folders(name))

    def __contains__(self, name: object) -> bool:
        return name in self._entries

    def __iter__(self) -> Iterator[str]:
        return iter(self._entries)

    def __len__(self) -> int:
        return len(self._entries)

    def layout(self, name: str) -> Table:
        """Return a table's schema and storage layout, as declared at creation."""
        return self._entries[name].table

    def folders(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return a table's data directories, optionally filtered by partition. Any Parquet reader can read them."""
        return [
            f"{self.root}/{name}/{folder}"
            for folder in self._entries[name].within(partitions)
        ]

    def has_files(self, name: str) -> bool:
        """Return whether a table exists and has at least one data directory."""
        return name in self and bool(self._entries[name].folders)

    def partitions(self, name: str) -> Counter[str]:
        """Return the number of writes that make up each of a table's partitions."""
        return Counter(map(_partition_of, self._entries[name].folders))

    def partitions_of(self, name: str, df: DataFrame) -> set[str]:
        """Collect the table partitions that ``df`` maps to. The number of dates or buckets bounds the result size."""
        partition_exprs = self.layout(name).partitioning.items()
        segments = (
            F.concat(F.lit(f"{column}="), expr.cast("string"))
            for column, expr in partition_exprs
        )
        return {
            row[0]
            for row in df.select(F.concat_ws("/", *segments)).distinct().collect()
        }

    def months(self, name: str) -> set[int]:
        """Return the months (``yyyyMM``) for which a month-partitioned table has rows."""
        return set(map(month_of, self.partitions(name)))

    def read_partitions(self, name: str, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions of a table without listing files in other partitions."""
        return self.read_folders(name, self.folders(name, partitions))

    def read_near(self, name: str, keys: DataFrame) -> DataFrame:
        """Read only the table partitions that ``keys`` map to."""
        return self.read_partitions(name, self.partitions_of(name, keys))

    def read_months(self, name: str, months: Collection[int]) -> DataFrame:
        """Read the given months of a month-partitioned table."""
        return self.read_partitions(name, month_partitions(months))

    def read_days(self, name: str, days: Collection[int]) -> DataFrame:
        """Read at least the given days (``yyyyMMdd``). For a month-partitioned table, most other days are skipped."""
        if self.layout(name).daily:
            return self.read_partitions(name, {f"{DAY_KEY}={day}" for day in days})
        months_df = self.read_months(name, {day // 100 for day in days})
        sort_column = self.layout(name).order
        return prune_by_days(months_df, sort_column, days) if sort_column else months_df

    def with_month_key(self, name: str) -> DataFrame:
        """Read a month-partitioned table with its ``month_key`` column, so that filters on it prune partitions."""
        entry = self._entries[name]
        if MONTH_KEY in entry.columns:
            return self[name]
        if not entry.folders:
            return self[name].withColumn(MONTH_KEY, month_key(entry.dated_by))
        return self.read_folders(name, self.folders(name), MONTH_KEY)

    def read_unshared(self, name: str, other: "Snapshot") -> DataFrame:
        """Read the directories of a table that are not in ``other``, another snapshot of the same store."""
        other_folders = set(other.folders(name))
        return self.read_folders(
            name,
            [folder for folder in self.folders(name) if folder not in other_folders],
        )

    def read_folders(
        self, name: str, folders: Sequence[str], *extra_columns: str
    ) -> DataFrame:
        """Read ``folders``, selecting the table's columns and any ``extra_columns`` from partition discovery."""
        table, paths = self.layout(name), tuple(folders)
        if not paths:
            return table.empty(self.spark)
        if paths not in self._scans:
            reader = self.spark.read.schema(f"{table.ddl}, write string").option(
                "basePath", f"{self.root}/{name}"
            )
            self._scans[paths] = reader.parquet(*paths)
        return self._scans[paths].selectExpr(*table.columns, *extra_columns)

    @contextmanager
    def read_bucketed(
        self, name: str, partitions: Collection[str] | None = None
    ) -> Iterator[DataFrame]:
        """Read a bucketed table so that, within the ``with`` block, a join on its bucket columns doesn't shuffle it.

        Spark can't split skewed partitions in a bucketed join, so the other side must have no hot keys.
        """
        table = self.layout(name)
        with external.passing_name(self.spark) as temp_name:
            external.register_external_table(
                self.spark,
                temp_name,
                table,
                f"{self.root}/{name}",
                self.folders(name, partitions),
            )
            yield self.spark.table(temp_name).selectExpr(*table.columns)


class Transaction(Snapshot):
    """The next, uncommitted version of a store. Reads include the transaction's own writes.

    Different tables may be written from different threads.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int, manifest: dict
    ) -> None:
        super().__init__(spark, root, version, manifest)
        self._written: list[str] = []

    def create(self, table: Table) -> None:
        """Create an empty table, replacing any existing table with the same name."""
        num_buckets = table.buckets
        if table.bucketed_by and not num_buckets:
            num_buckets = int(
                self.spark.conf.get(BUCKETS_SETTING, None)
                or self.spark.sparkContext.defaultParallelism
            )
        layout = (
            table.dated_by,
            table.sorted_by,
            table.split_by,
            list(table.bucketed_by),
            num_buckets,
            table.daily,
        )
        self._entries[table.name] = _ManifestEntry(dict(table.columns), *layout)

    def ensure(self, *tables: Table) -> None:
        """Create each of ``tables`` if it doesn't exist."""
        for table in tables:
            if table.name not in self:
                self.create(table)

    def clear(self, name: str) -> None:
        """Truncate a table, keeping its schema."""
        self._entries[name].folders = []

    def save(self, name: str, df: DataFrame) -> None:
        """Create or replace a table with the schema and rows of ``df``."""
        self.create(Table(name, dict(df.dtypes)))
        self.append(name, df)

    def append(self, name: str, df: DataFrame, arranged: bool = False) -> None:
        """Append ``df`` to a table without modifying existing files.

        Rows are shuffled by the table's partition columns. Set ``arranged`` if ``df`` is already partitioned that way.
        """
        self._entries[name].folders += self._write(name, df, arranged)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, which may be derived from the table itself."""
        self._entries[name].folders = self._write(name, df, arranged=False)

    def replace_partitions(
        self, name: str, partitions: Collection[str], df: DataFrame
    ) -> None:
        """Overwrite the given partitions of a table with ``df``. A partition may end up empty."""
        self.drop_partitions(name, partitions)
        self.append(name, df)

    def drop_partitions(self, name: str, partitions: Collection[str]) -> None:
        """Drop the given partitions from a table."""
        entry = self._entries[name]
        entry.folders = [
            folder
            for folder in entry.folders
            if _partition_of(folder) not in partitions
        ]

    def compact(self, name: str, max_writes: int = 1) -> None:
        """Compact each partition of a table that consists of more than ``max_writes`` writes."""
        if fragmented := {
            partition
            for partition, writes in self.partitions(name).items()
            if writes > max_writes
        }:
            self.replace_partitions(
                name, fragmented, self.read_partitions(name, fragmented)
            )

    def rebucket(self, name: str, buckets: int) -> None:
        """Rewrite a bucketed table with the given bucket count, if it differs from the current one."""
        entry = self._entries[name]
        if entry.bucketed_by and entry.buckets != buckets:
            entry.buckets = buckets
            self.replace(name, self[name])

    def manifest(self) -> str:
        """Serialize the transaction's current state as a JSON manifest."""
        tables = {name: asdict(entry) for name, entry in sorted(self._entries.items())}
        return json.dumps(
            {"tables": tables, "marks": dict(sorted(self.marks.items()))}, indent=1
        )

    def abandon(self) -> None:
        """Roll back by deleting the directories this transaction wrote. Must not be called after a commit."""
        for path in self._written:
            Folder(self.spark, path).remove()

    def _write(self, name: str, df: DataFrame, arranged: bool) -> list[str]:
        table = self.layout(name)
        base_path = f"{self.root}/{name}/"
        path = f"{base_path}write={uuid.uuid4().hex}"
        self._written.append(path)
        partitioning = table.partitioning
        sort_columns = [table.order] if table.order else list(table.bucketed_by)
        df = table.conform(df).withColumns(partitioning)
        if partitioning and not arranged:
            # Rebalancing splits a large partition over many tasks and keeps a small one in a single file.
            df = df.hint("rebalance", *partitioning)
        if table.bucketed_by:
            with external.passing_name(df.sparkSession) as temp_name:
                writer = df.write.partitionBy(*partitioning).bucketBy(
                    table.buckets, *table.bucketed_by
                )
                writer.sortBy(*sort_columns).saveAsTable(
                    temp_name, "parquet", path=path, compression=COMPRESSION
                )
        else:
            df = (
                df.sortWithinPartitions(*partitioning, *sort_columns)
                if sort_columns
                else df
            )
            df.write.options(**_key_encoding_options(table)).partitionBy(
                *partitioning
            ).parquet(path, compression=COMPRESSION)
        return [
            folder.removeprefix(base_path)
            for folder in _list_partition_dirs(self.spark, path, partitioning)
        ]


def _key_encoding_options(table: Table) -> dict[str, bool]:
    """Return the Parquet options that disable dictionary encoding for surrogate keys.

    A file's dictionary grows with the dimension until it overflows, and its bit-packed indices compress poorly.
    """
    key_columns = (
        name
        for name, dtype in table.columns.items()
        if dtype == "bigint" and name.endswith("_key")
    )
    return {f"parquet.enable.dictionary#{name}": False for name in key_columns}


def _list_partition_dirs(
    spark: SparkSession, path: str, columns: Collection[str]
) -> list[str]:
    """List the directories matching ``<path>/<first column>=*/<second column>=*/...``."""
    paths = [path]
    for column in columns:
        paths = [
            f"{parent}/{name}"
            for parent in paths
            for name in Folder(spark, parent).names(f"{column}=")
        ]
    return paths


class TableStore:
    """A versioned set of Parquet tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        # Spark's catalog would resolve a relative path against its own warehouse directory.
        self.root = Folder(spark, str(root)).absolute_path()
        self._manifests = Folder(spark, f"{self.root}/_manifests")

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        return Snapshot(self.spark, self.root, *self._latest())

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically when the ``with`` block exits, or rolls back on error.

        On success, the store's catalog databases are refreshed even if nothing was written, because an
        earlier job may have failed between its commit and its refresh.
        """
        txn = Transaction(self.spark, self.root, *self._latest())
        initial_manifest = txn.manifest()
        try:
            yield txn
        except BaseException:
            txn.abandon()
            raise
        if (manifest := txn.manifest()) != initial_manifest:
            self._manifests.publish_text(_manifest_name(txn.version + 1), manifest)
            log.info("published version %d of %s", txn.version + 1, self.root)
        databases.refresh_databases(txn)

    def publish_as(
        self, database: str, tables: Iterable[str] | None = None
    ) -> list[str]:
        """Register ``tables`` (default: all) in a Spark catalog database that is refreshed after every transaction.

        Returns:
            The tables whose catalog entries were missing or stale. All other entries are left unchanged.
        """
        snapshot = self.snapshot()
        return databases.publish(
            snapshot, database, snapshot if tables is None else tables
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the table ``name`` and return the stored table."""
        with self.change() as txn:
            txn.save(name, df)
        return txn[name]

    def compact(self, buckets: int | None = None) -> None:
        """Compact small files in all tables. If ``buckets`` is set, also rebucket the bucketed tables."""
        with self.change() as txn:
            for name in list(txn):
                if buckets:
                    txn.rebucket(name, buckets)
                txn.compact(name)

    def retired_folders(self) -> list[str]:
        """Return the data directories that the latest snapshot doesn't reference.

        They are safe to delete while no job is writing to the store or reading an older snapshot.
        """
        snapshot = self.snapshot()
        unreferenced = []
        for name in snapshot:
            on_disk = _list_partition_dirs(
                self.spark,
                f"{self.root}/{name}",
                ["write", *snapshot.layout(name).partitioning],
            )
            unreferenced += sorted(set(on_disk) - set(snapshot.folders(name)))
        return unreferenced

    def _latest(self) -> tuple[int, dict]:
        """Find the latest manifest by binary search, since versions are contiguous and streams commit very many."""

        def is_missing(version: int) -> bool:
            return not self._manifests.has(_manifest_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = bisect_left(range(1, upper_bound), True, key=is_missing)
        return version, (
            json.loads(self._manifests.read_text(_manifest_name(version)))
            if version
            else {}
        )
