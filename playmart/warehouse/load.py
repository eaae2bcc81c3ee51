"""Load the warehouse. A single entry point handles initial loads, incremental loads and restarts."""

import logging
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import SparkSession

from playmart.concurrency import map_concurrently, run_concurrently
from playmart.errors import InputRefused, LoadFailed
from playmart.operators.collation import EXACT
from playmart.scratch import ScratchScope
from playmart.sources.extracts import open_tables
from playmart.sources.keys import KeyPolicy
from playmart.sources.model import INPUT_TABLES, PLAY_HISTORY
from playmart.sources.store import Transaction, Snapshot, TableStore
from playmart.sources.table import Tables
from playmart.warehouse import dimensions, facts, ledger
from playmart.warehouse.calendar import build_full_calendar
from playmart.warehouse.run import LoadRun
from playmart.warehouse.schema import DIM_DATE, LOADED_TABLES, get_source_table_name

log = logging.getLogger(__name__)

_LOADERS: dict[str, Callable[[Transaction, LoadRun], None]] = {
    "dim_genre": dimensions.load_genres,
    "dim_artist": dimensions.load_artists,
    "dim_listener": dimensions.load_listeners,
    "dim_song": dimensions.load_songs,
    "dim_playlist": dimensions.load_playlists,
    "fact_playlist_song": facts.load_playlist_entries,
    "fact_play_history": facts.load_plays,
}


@dataclass(frozen=True)
class LoadStatus:
    """The result of a warehouse load.

    Attributes:
        outcome: 'loaded', 'stopped' (only dimensions committed) or 'refused' (nothing committed).
        warehouse: A snapshot of the warehouse after the load.
        reason: Why the load didn't succeed.
    """

    outcome: Literal["loaded", "stopped", "refused"]
    warehouse: Snapshot
    reason: str = ""

    @property
    def succeeded(self) -> bool:
        """Whether every table was loaded."""
        return self.outcome == "loaded"

    def loaded(self) -> Snapshot:
        """Return the warehouse snapshot, or raise ``LoadFailed`` if the load didn't succeed."""
        if not self.succeeded:
            raise LoadFailed(f"load {self.outcome}: {self.reason}")
        return self.warehouse


def load_warehouse(
    spark: SparkSession,
    source: str | Tables,
    warehouse: str,
    run_at: datetime | None = None,
    *,
    tables: Iterable[str] = tuple(LOADED_TABLES),
    keys: KeyPolicy = KeyPolicy.REFUSE,
    replay_history: bool = False,
    collation: str = EXACT,
    should_stop: Callable[[], bool] = lambda: False,
) -> LoadStatus:
    """Bring the warehouse up to date with the source, creating it if necessary.

    All dimensions are committed in one transaction, then both fact tables in another. Each step
    depends only on persisted state, so loads are idempotent: an interrupted load can be rerun, and
    loading an unchanged source is a no-op.

    Args:
        spark: The Spark session.
        source: The path to a source store or a directory of extracts, or the source tables themselves.
        warehouse: The warehouse's root directory.
        run_at: The update timestamp of changed rows and the start time of new versions. Defaults to now.
        tables: The tables to load. Dimensions that they depend on are loaded too.
        keys: The policy for null or duplicate primary keys. By default the source is rejected.
        replay_history: Rebuild listener versions from the source's ``listener_edits``. Requires a
            warehouse with no plays, so that no facts reference the listener keys yet.
        collation: Ignore changes between strings that are equal under this collation; see ``operators.collation``.
        should_stop: Called between the dimension and fact loads. Return true to stop, e.g. on a timeout.
    """
    store = TableStore(spark, warehouse)
    run_at = run_at or datetime.now()
    run = LoadRun(
        open_tables(spark, source),
        store.snapshot(),
        run_at,
        keys,
        replay_history,
        collation,
    )
    target_tables = _resolve_dependencies(tables)
    with ScratchScope():
        try:
            with store.change() as txn:
                run_concurrently(
                    spark,
                    lambda: _load_tables(
                        txn,
                        run,
                        target_tables,
                        ["dim_genre", "dim_artist"],
                        ["dim_song"],
                    ),
                    lambda: _load_tables(
                        txn, run, target_tables, ["dim_listener"], ["dim_playlist"]
                    ),
                    lambda: _ensure_calendar(txn, target_tables),
                    lambda: _check_source(run, target_tables - {"fact_play_history"}),
                    lambda: _check_plays(run, target_tables),
                )
        except InputRefused as error:
            return LoadStatus("refused", store.snapshot(), str(error))
        if should_stop():
            return LoadStatus(
                "stopped", store.snapshot(), "asked to stop before the facts"
            )
        with store.change() as txn:
            _load_tables(
                txn, run, target_tables, ["fact_playlist_song", "fact_play_history"]
            )
    return LoadStatus("loaded", store.snapshot())


def _resolve_dependencies(table_names: Iterable[str]) -> set[str]:
    return {
        required
        for name in table_names
        for required in (
            name,
            *_resolve_dependencies(LOADED_TABLES[name].parents.values()),
        )
    }


def _load_tables(
    txn: Transaction, run: LoadRun, target_tables: Collection[str], *steps: list[str]
) -> None:
    """Run the steps sequentially, loading the target tables within each step concurrently."""

    def load_table(name: str) -> None:
        log.info("loading %s", name)
        _LOADERS[name](txn, run)

    for step in steps:
        map_concurrently(
            txn.spark, load_table, [name for name in step if name in target_tables]
        )


def _ensure_calendar(txn: Transaction, target_tables: Collection[str]) -> None:
    if "fact_play_history" in target_tables and DIM_DATE.name not in txn:
        txn.create(DIM_DATE)
        txn.append(DIM_DATE.name, build_full_calendar(txn.spark))


def _check_source(run: LoadRun, target_tables: Collection[str]) -> None:
    """Validate the schema and primary keys of each target's source table. Opening a table checks its schema."""
    source_tables = [
        INPUT_TABLES[get_source_table_name(LOADED_TABLES[name])]
        for name in sorted(target_tables)
    ]
    run.keys.check(
        {table.name: run.source[table.name] for table in source_tables}, source_tables
    )


def _check_plays(run: LoadRun, target_tables: Collection[str]) -> None:
    """Validate the plays' schema and primary keys, skipping unchanged plays that the last load validated."""
    if "fact_play_history" not in target_tables:
        return
    plays = run.source[PLAY_HISTORY.name]
    if (
        run.keys is KeyPolicy.REFUSE
        and ledger.keys_were_checked(run.before)
        and not run.replay_history
    ):
        if not (run.play_changes and run.play_changes.days):
            return
        plays = run.play_changes.within(plays)
    run.keys.check({PLAY_HISTORY.name: plays}, [PLAY_HISTORY])
