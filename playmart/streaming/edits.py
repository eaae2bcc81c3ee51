"""Streaming jobs over edit logs, which may contain late or duplicate records."""

from pyspark.sql import DataFrame

from playmart.concurrency import map_concurrently, run_concurrently
from playmart.operators.relational import last_per_key, union_all
from playmart.operators.skipping import semi_join_batch
from playmart.scratch import materialize
from playmart.sources.model import (
    EDIT_ORDER,
    ENTRY_EDITS,
    LISTENER,
    LISTENER_EDITS,
    PLAYLIST_SONG,
)
from playmart.sources.rewrite import rewrite_buckets, upsert
from playmart.sources.store import Transaction
from playmart.sources.table import Table, Tables
from playmart.streaming.job import StreamJob
from playmart.warehouse.history import listener_versions


class ListenerVersionsStream(StreamJob):
    """Maintains each listener's version history (SCD Type 2).

    A late edit can add, shift or remove versions at any point in the history, so edits are stored and each
    batch rebuilds the history of only the affected listeners.
    """

    NAME = "listener_versions"
    INPUTS = (LISTENER_EDITS,)

    _VERSION = {
        "listener_id": "bigint",
        "version_no": "int",
        "listener_name": "string",
        "email": "string",
    }
    _VALIDITY = {"from_dt": "timestamp_ntz", "to_dt": "timestamp_ntz"}
    _VERSIONS = Table(NAME, _VERSION | _VALIDITY, bucketed_by=LISTENER.key)
    _SIGN_UPS = Table("sign_up_profiles", LISTENER.columns, bucketed_by=LISTENER.key)
    _EDITS = Table("profile_edits", LISTENER_EDITS.columns, bucketed_by=LISTENER.key)

    def _prepare(self, txn: Transaction, source: Tables) -> None:
        txn.ensure(self._VERSIONS, self._SIGN_UPS, self._EDITS)
        run_concurrently(
            self.spark,
            lambda: txn.append(self._SIGN_UPS.name, source["listener"]),
            lambda: txn.append(
                self.NAME, listener_versions(source["listener"], txn[self._EDITS.name])
            ),
        )

    def _apply(self, txn: Transaction, batch: DataFrame, source: Tables) -> None:
        affected_ids, _ = run_concurrently(
            self.spark,
            lambda: materialize(batch.select("listener_id").distinct()),
            lambda: txn.append(self._EDITS.name, batch),
        )

        def read_affected_rows(table: Table) -> DataFrame:
            return semi_join_batch(
                txn.read_near(table.name, affected_ids), affected_ids, "listener_id"
            )

        versions = listener_versions(
            *map_concurrently(
                self.spark, read_affected_rows, (self._SIGN_UPS, self._EDITS)
            )
        )
        upsert(txn, self.NAME, affected_ids, versions)


class PlaylistMirrorStream(StreamJob):
    """Maintains a replica of all playlist-song pairs, each with the timestamp of its latest edit.

    The latest edit per pair is also stored, so that a late-arriving older insert can't undo a delete.
    """

    NAME = "playlist_mirror"
    INPUTS = (ENTRY_EDITS,)

    _PAIRS = Table(
        NAME,
        {**PLAYLIST_SONG.columns, "last_edited_at": "timestamp_ntz"},
        bucketed_by=PLAYLIST_SONG.key,
    )
    _DECIDING = Table(
        "mirrored_edits", ENTRY_EDITS.columns, bucketed_by=PLAYLIST_SONG.key
    )

    def _prepare(self, txn: Transaction, source: Tables) -> None:
        txn.ensure(self._PAIRS, self._DECIDING)
        txn.append(
            self.NAME,
            source["playlist_song"]
            .distinct()
            .selectExpr("*", "NULL AS last_edited_at"),
        )

    def _apply(self, txn: Transaction, batch: DataFrame, source: Tables) -> None:
        # Both tables use the same bucketing, so the batch affects the same partitions in each.
        key_columns = PLAYLIST_SONG.key
        affected_partitions = txn.partitions_of(self.NAME, batch)
        stored_edits = semi_join_batch(
            txn.read_partitions(self._DECIDING.name, affected_partitions),
            batch,
            *key_columns
        )
        latest_edits = materialize(
            last_per_key(union_all([stored_edits, batch]), key_columns, EDIT_ORDER)
        )
        active_entries = latest_edits.where("NOT is_delete").withColumnRenamed(
            "edited_at", "last_edited_at"
        )
        run_concurrently(
            self.spark,
            lambda: rewrite_buckets(
                txn, self.NAME, affected_partitions, latest_edits, active_entries
            ),
            lambda: rewrite_buckets(
                txn,
                self._DECIDING.name,
                affected_partitions,
                latest_edits,
                latest_edits,
            ),
        )
