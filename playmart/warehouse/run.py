"""Context shared by all steps of a warehouse load."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from playmart.operators.collation import EXACT
from playmart.operators.relational import find_missing_ids
from playmart.sources.arrivals import get_table_paths
from playmart.sources.keys import KeyPolicy
from playmart.sources.store import Snapshot
from playmart.sources.table import Tables
from playmart.warehouse.ledger import PlayChanges


@dataclass(frozen=True)
class LoadRun:
    """Source tables, pre-load warehouse snapshot, load timestamp and the options documented in ``load_warehouse``."""

    source: Tables
    before: Snapshot
    at: datetime
    keys: KeyPolicy = KeyPolicy.REFUSE
    replay_history: bool = False
    collation: str = EXACT

    @cached_property
    def plays(self) -> DataFrame:
        """The plays to load. Listeners found only in a replayed change log are excluded until they exist in the source."""
        plays = self.source["play_history"]
        if not self.replay_history:
            return plays
        missing_listener_ids = find_missing_ids(
            plays, self.source["listener"], "listener_id"
        )
        return plays.dropna(subset="listener_id").join(
            missing_listener_ids, "listener_id", "left_anti"
        )

    @property
    def play_folders(self) -> list[str]:
        """The source paths containing exactly the rows in ``plays``, or an empty list if there are none."""
        return (
            [] if self.replay_history else get_table_paths(self.source, "play_history")
        )

    @cached_property
    def play_changes(self) -> PlayChanges | None:
        """Changes to the plays since the last load, if any. Computed on first access and cached for later steps."""
        return PlayChanges.find(self.before, self.plays, self.play_folders)
