"""Track processed source plays so that incremental loads don't have to read or compare the full history.

Plays can arrive arbitrarily late, but history is usually unchanged. The ledger has three tables:

* The processed source *files*. While the source is append-only, only new files are read.
* A fingerprint per *cell*, a (play date, listener hash bucket) pair. If files were replaced, or the source isn't
  file-based, a single scan detects the changed cells, and only those need a row-level comparison.
* The plays *waiting* for their listener or song, so that a late-arriving dimension member needs no history scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import map_concurrently, run_concurrently
from playmart.functions.dates import date_key
from playmart.operators.relational import (
    broadcast_if_small,
    flag_matches,
    union_all,
    find_missing_ids,
)
from playmart.operators.skipping import prune_by_days
from playmart.scratch import materialize
from playmart.sources.arrivals import (
    FILE_METADATA_COLUMNS,
    list_new_files,
    with_file_metadata,
)
from playmart.sources.model import PLAY_KEY_COLUMNS, PLAY_HISTORY
from playmart.sources.store import Transaction, Snapshot
from playmart.sources.table import Table
from playmart.warehouse.calendar import is_loadable
from playmart.warehouse.lookups import get_key_map, last_key

_CELL_COLUMNS = {"play_date": "date", "bucket": "int"}
_BUCKET_EXPR = "pmod(hash(listener_id), 64) AS bucket"

# Sums of two independent 32-bit hashes: insensitive to row order but sensitive to duplicates.
_FINGERPRINT_EXPRS = {
    "play_count": "1",
    "first_hash": "hash(listener_id, song_id)",
    "second_hash": "shiftright(xxhash64(listener_id, song_id), 32)",
}

LOADED_FILES = Table(
    "loaded_play_files", {**FILE_METADATA_COLUMNS, "play_count": "bigint"}
)
LOADED_CELLS = Table(
    "loaded_play_cells", _CELL_COLUMNS | dict.fromkeys(_FINGERPRINT_EXPRS, "bigint")
)
WAITING_PLAYS = Table("waiting_plays", PLAY_HISTORY.columns)
TABLES = (LOADED_FILES, LOADED_CELLS, WAITING_PLAYS)

_ENTITIES = ("listener", "song")
_KEYS_CHECKED = f"{LOADED_CELLS.name}.keys_checked"
_WAITING_SINCE = f"{WAITING_PLAYS.name}.last_keys"


@dataclass(frozen=True)
class PlayScan:
    """The ``plays`` that a load must read.

    Attributes:
        files: The source files, if any, with the play count of each.
        is_addition: Whether the scan is incremental (new files only) rather than a full scan.
    """

    plays: DataFrame
    files: DataFrame | None = None
    is_addition: bool = False

    @classmethod
    def of(
        cls, warehouse: Snapshot, plays: DataFrame, source_dirs: Sequence[str]
    ) -> "PlayScan | None":
        """Build a scan of ``plays``, limited to new files where possible. Return ``None`` if no file is new.

        If ``source_dirs`` is given, ``plays`` must consist of all rows in those directories.
        """
        if not source_dirs:
            return cls(plays)
        has_loaded_files = warehouse.has_files(LOADED_FILES.name)
        new_files = (
            list_new_files(source_dirs, warehouse[LOADED_FILES.name])
            if has_loaded_files
            else None
        )
        if new_files == []:
            return None
        df = (
            with_file_metadata(plays).where(F.col("file_path").isin(new_files))
            if new_files
            else with_file_metadata(plays)
        )
        return cls(
            df.select(*PLAY_KEY_COLUMNS),
            df.groupBy(*FILE_METADATA_COLUMNS).agg(F.count("*").alias("play_count")),
            bool(new_files),
        )

    def fingerprints(self) -> DataFrame:
        """Compute a fingerprint of the scanned plays for each cell."""
        agg_exprs = (
            F.expr(f"try_sum({expr}) AS {name}")
            for name, expr in _FINGERPRINT_EXPRS.items()
        )
        return self.plays.groupBy("play_date", F.expr(_BUCKET_EXPR)).agg(*agg_exprs)


@dataclass(frozen=True)
class PlayChanges:
    """Changes to the source plays since the last load.

    Attributes:
        scan: The plays that had to be read.
        fingerprints: The fingerprints of all scanned cells.
        days: The number of changed cells per day (``yyyyMMdd``, or ``None``), omitting unchanged days.
    """

    scan: PlayScan
    fingerprints: DataFrame
    days: dict[int | None, int]

    @classmethod
    def find(
        cls, warehouse: Snapshot, plays: DataFrame, source_dirs: Sequence[str] = ()
    ) -> "PlayChanges | None":
        """Compare ``plays`` with the ledger in at most one scan. Return ``None`` if no cell or file is new or changed."""
        if (scan := PlayScan.of(warehouse, plays, source_dirs)) is None:
            return None
        # A new file changes its cells even if it duplicates an earlier file.
        loaded_cells = (
            LOADED_CELLS.empty(warehouse.spark)
            if scan.is_addition
            else _read_or_empty(warehouse, LOADED_CELLS)
        )
        cells = materialize(
            flag_matches(
                scan.fingerprints(),
                loaded_cells,
                list(LOADED_CELLS.columns),
                "is_unchanged",
            )
        )
        daily_counts = (
            cells.groupBy(date_key("play_date"))
            .agg(F.expr("count_if(NOT is_unchanged)"))
            .collect()
        )
        changed_days = {
            day_key: num_changed for day_key, num_changed in daily_counts if num_changed
        }
        return (
            cls(scan, cells, changed_days)
            if changed_days or (daily_counts and scan.files is not None)
            else None
        )

    @property
    def dated_days(self) -> set[int]:
        """The non-null day keys with at least one changed cell."""
        return self.days.keys() - {None}

    @property
    def due(self) -> DataFrame:
        """The candidate plays, which may not have been processed yet."""
        return (
            self.scan.plays if self.scan.is_addition else self.within(self.scan.plays)
        )

    def within(self, plays: DataFrame) -> DataFrame:
        """Filter ``plays`` to the changed cells, plus all plays with a null date if any of those changed."""
        changed_plays = self.in_changed_cells(
            prune_by_days(plays, "play_date", self.dated_days)
        )
        return (
            changed_plays.union(
                plays.where("play_date IS NULL").select(*PLAY_KEY_COLUMNS)
            )
            if None in self.days
            else changed_plays
        )

    def in_changed_cells(self, plays: DataFrame) -> DataFrame:
        """Filter ``plays`` to the changed cells."""
        changed_cells = broadcast_if_small(
            self.fingerprints.where("NOT is_unchanged").select(*_CELL_COLUMNS),
            sum(self.days.values()),
        )
        return (
            plays.selectExpr(*PLAY_KEY_COLUMNS, _BUCKET_EXPR)
            .join(changed_cells, list(_CELL_COLUMNS))
            .select(*PLAY_KEY_COLUMNS)
        )


def get_released_plays(warehouse: Snapshot) -> DataFrame | None:
    """Return the waiting plays whose listener and song now exist, or ``None`` if there are none."""
    if warehouse.marks.get(_WAITING_SINCE) == _format_last_keys(warehouse):
        return None
    released = materialize(
        _with_ready_flag(warehouse, _read_or_empty(warehouse, WAITING_PLAYS))
        .where("is_ready")
        .select(*PLAY_KEY_COLUMNS)
    )
    return None if released.isEmpty() else released


def keys_were_checked(warehouse: Snapshot) -> bool:
    """Return whether the plays in the ledger passed primary key validation."""
    return bool(warehouse.marks.get(_KEYS_CHECKED))


def record_scan(
    warehouse: Transaction, scan: PlayScan, fingerprints: DataFrame
) -> None:
    """Record the files and cell fingerprints of a scan whose plays are now loaded or waiting."""
    files = scan.files
    if scan.is_addition:
        files = warehouse[LOADED_FILES.name].unionByName(files)
        combined = warehouse[LOADED_CELLS.name].unionByName(
            LOADED_CELLS.conform(fingerprints)
        )
        fingerprints = combined.groupBy(*_CELL_COLUMNS).agg(
            *(F.try_sum(name).alias(name) for name in _FINGERPRINT_EXPRS)
        )
    run_concurrently(
        warehouse.spark,
        partial(warehouse.replace, LOADED_CELLS.name, fingerprints),
        lambda: (
            warehouse.clear(LOADED_FILES.name)
            if files is None
            else warehouse.replace(LOADED_FILES.name, files)
        ),
    )


def record_waiting(warehouse: Transaction, offered: DataFrame) -> None:
    """Record the loadable plays, incoming or already waiting, whose listener or song is still missing."""
    plays = (
        offered.dropna()
        .where(is_loadable("play_date"))
        .unionByName(warehouse[WAITING_PLAYS.name])
    )
    warehouse.replace(
        WAITING_PLAYS.name,
        _with_ready_flag(warehouse, plays).where("NOT is_ready").distinct(),
    )


def record_load(warehouse: Transaction, keys_checked: bool) -> None:
    """Record the dimension key high-water marks and whether all plays in the ledger passed key validation."""
    warehouse.marks |= {
        _WAITING_SINCE: _format_last_keys(warehouse),
        _KEYS_CHECKED: int(keys_checked),
    }


def invalidate_since(warehouse: Transaction, start_date: date) -> None:
    """Mark dates on or after ``start_date`` for reprocessing after plays are deleted from the fact table."""
    warehouse.ensure(*TABLES)
    warehouse.clear(LOADED_FILES.name)
    warehouse.replace(
        LOADED_CELLS.name,
        warehouse[LOADED_CELLS.name].where(F.col("play_date") < start_date),
    )


def invalidate_listeners(
    warehouse: Transaction, listeners: DataFrame, deleted_plays: DataFrame
) -> None:
    """Drop the waiting plays of erased ``listeners``, and invalidate their cells and those of ``deleted_plays``."""
    warehouse.ensure(*TABLES)
    warehouse.clear(LOADED_FILES.name)
    waiting = flag_matches(
        warehouse[WAITING_PLAYS.name], listeners, ["listener_id"], "is_erased"
    )
    stale_cells = (
        union_all([deleted_plays, waiting.where("is_erased")])
        .selectExpr("play_date", _BUCKET_EXPR)
        .distinct()
    )
    warehouse.replace(
        LOADED_CELLS.name,
        warehouse[LOADED_CELLS.name].join(
            stale_cells, list(_CELL_COLUMNS), "left_anti"
        ),
    )
    warehouse.replace(WAITING_PLAYS.name, waiting.where("NOT is_erased"))


def _read_or_empty(warehouse: Snapshot, table: Table) -> DataFrame:
    return (
        warehouse[table.name]
        if table.name in warehouse
        else table.empty(warehouse.spark)
    )


def _format_last_keys(warehouse: Snapshot) -> str:
    return ", ".join(f"{entity} {last_key(warehouse, entity)}" for entity in _ENTITIES)


def _with_ready_flag(warehouse: Snapshot, plays: DataFrame) -> DataFrame:
    """Add ``is_ready``: whether the play's listener and song exist in the dimensions. Both ids must be non-null."""
    key_maps = {
        "listener_id": get_key_map(warehouse, "listener", "is_current").where(
            "is_current"
        ),
        "song_id": get_key_map(warehouse, "song"),
    }
    missing_listeners, missing_songs = map_concurrently(
        warehouse.spark,
        lambda column: find_missing_ids(plays, key_maps[column], column),
        key_maps,
    )
    plays = flag_matches(plays, missing_listeners, ["listener_id"], "lacks_listener")
    plays = flag_matches(plays, missing_songs, ["song_id"], "lacks_song")
    return plays.selectExpr(
        *PLAY_KEY_COLUMNS, "NOT (lacks_listener OR lacks_song) AS is_ready"
    )
