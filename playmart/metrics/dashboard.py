"""Refresh the dashboard's timelines incrementally.

Play counts are stored per song and month. They do not include names, so renaming a genre or reclassifying a
song restates historical months without recomputing their counts.

The warehouse's fact folders are immutable, so the dashboard tracks which ones it has processed. Plays in new
folders are added to the stored counts, and a month is fully recomputed only if one of its folders was removed.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.concurrency import map_concurrently
from playmart.errors import InputRefused
from playmart.functions.dates import month_label
from playmart.metrics.base import filter_to_most_played, sum_plays
from playmart.metrics.warehouse import WarehouseMetrics
from playmart.operators.collation import EXACT
from playmart.scratch import ScratchScope, materialize
from playmart.sources.store import (
    Transaction,
    Snapshot,
    TableStore,
    month_of,
    month_partitions,
)
from playmart.sources.table import MONTH_KEY, Table
from playmart.warehouse.schema import FACT_PLAY_HISTORY

MONTHLY_SONG_PLAYS = Table(
    "monthly_song_plays",
    {"song_key": "bigint", MONTH_KEY: "int", "play_count": "bigint"},
)

_COUNTED_FOLDERS_KEY = f"{MONTHLY_SONG_PLAYS.name}.counted_folders"


@dataclass(frozen=True)
class RefreshResult:
    """The refreshed ``dashboard`` snapshot and the ``months`` (``yyyyMM``) whose counts were written.

    A month is included if its plays were added to, deleted or compacted.
    """

    dashboard: Snapshot
    months: set[int]


def refresh_dashboard(
    spark: SparkSession, warehouse: str, output: str, collation: str = EXACT
) -> RefreshResult:
    """Update the play counts at ``output`` from the warehouse and rebuild the timelines from them.

    Publishes ``monthly_song_plays``, ``monthly_genre_plays``, and the metrics ``monthly_plays``,
    ``top_song_timeline`` and ``top_genre_timeline`` in one transaction. Names are compared using ``collation``.
    """
    warehouse_snapshot = TableStore(spark, warehouse).snapshot()
    store = TableStore(spark, output)
    if FACT_PLAY_HISTORY.name not in warehouse_snapshot:
        raise InputRefused(f"{warehouse} holds no loaded plays")
    with ScratchScope(), store.change() as txn:
        updated_months = _update_counts(txn, warehouse_snapshot)
        tables = {
            "dim_song": warehouse_snapshot["dim_song"],
            MONTHLY_SONG_PLAYS.name: txn[MONTHLY_SONG_PLAYS.name],
        }
        metrics = _MonthlyMetrics(tables, collation=collation)
        metrics.share_scans()
        map_concurrently(
            spark, lambda name: txn.save(name, metrics.compute(name)), metrics.NAMES
        )
    return RefreshResult(store.snapshot(), updated_months)


def _update_counts(txn: Transaction, warehouse: Snapshot) -> set[int]:
    txn.ensure(MONTHLY_SONG_PLAYS)
    current = set(warehouse.folders(FACT_PLAY_HISTORY.name))
    processed = set(txn.marks.get(_COUNTED_FOLDERS_KEY, ()))
    rewritten_months = set(map(month_of, processed - current))
    appended_months = set(map(month_of, current - processed)) - rewritten_months
    if rewritten_months or appended_months:
        pending = sorted(
            folder
            for folder in current
            if folder not in processed or month_of(folder) in rewritten_months
        )
        plays = warehouse.read_folders(FACT_PLAY_HISTORY.name, pending).selectExpr(
            "song_key", MONTH_KEY, "1L AS play_count"
        )
        counts = sum_plays(
            plays.unionByName(
                txn.read_months(MONTHLY_SONG_PLAYS.name, appended_months)
            ),
            "song_key",
            MONTH_KEY,
        )
        txn.replace_partitions(
            MONTHLY_SONG_PLAYS.name,
            month_partitions(rewritten_months | appended_months),
            counts,
        )
        txn.marks[_COUNTED_FOLDERS_KEY] = sorted(current)
    return rewritten_months | appended_months


class _MonthlyMetrics(WarehouseMetrics):
    """Warehouse metrics that can be computed from the stored counts at song-month grain."""

    NAMES = (
        "monthly_plays",
        "top_song_timeline",
        "top_genre_timeline",
        "monthly_genre_plays",
    )

    def share_scans(self) -> None:
        """Materialize monthly counts by genre for reuse by both genre metrics."""
        grouped = self._plays.join(self._song_genres(), "song").groupBy(
            MONTH_KEY, "genre_name"
        )
        counts = grouped.agg(
            F.expr("sum(play_count) AS play_count"), F.expr("count(*) AS song_count")
        )
        self._genre_months = materialize(counts)

    def top_genre_timeline(self, k: int = 5) -> DataFrame:
        """Return monthly plays of the most played genre names, breaking ties by name."""
        return self._timeline(
            filter_to_most_played(
                self._genre_months, self._genre_months, "genre_name", k
            ),
            "genre_name",
        )

    def monthly_genre_plays(self) -> DataFrame:
        """Count plays and distinct songs played per month and genre name, using each song's current genre."""
        month = month_label(MONTH_KEY).alias("month")
        return self._genre_months.select(
            month, "genre_name", "play_count", "song_count"
        )

    @cached_property
    def _plays(self) -> DataFrame:
        return self.tables[MONTHLY_SONG_PLAYS.name].withColumnRenamed(
            "song_key", "song"
        )
