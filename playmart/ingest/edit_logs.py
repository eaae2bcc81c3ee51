"""Apply the three edit logs to the source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.concurrency import map_concurrently, run_concurrently
from playmart.ingest.play_feed import extend_play_history
from playmart.operators.changes import apply_change_log
from playmart.operators.relational import last_per_key
from playmart.scratch import ScratchScope, materialize
from playmart.sources import model
from playmart.sources.extracts import open_tables
from playmart.sources.mixed import select_table_rows
from playmart.sources.model import (
    ARTIST,
    CATALOG_EDITS,
    EDIT_ORDER,
    GENRE,
    LISTENER,
    PLAYLIST,
    PLAYLIST_SONG,
    SONG,
)
from playmart.sources.rewrite import rewrite_buckets
from playmart.sources.store import Transaction, Snapshot, TableStore
from playmart.sources.table import Table, Tables
from playmart.sources.views import LazyViews

EDITED_TABLES = (GENRE, ARTIST, SONG, LISTENER, PLAYLIST, PLAYLIST_SONG)


def get_log_table(table: Table) -> Table:
    """Return the edit log table for a source table."""
    return {
        LISTENER.name: model.LISTENER_EDITS,
        PLAYLIST_SONG.name: model.ENTRY_EDITS,
    }.get(table.name, CATALOG_EDITS)


def get_table_edits(table: Table, logs: Tables) -> DataFrame:
    """Return the edits for one source table, using that table's column names."""
    log = get_log_table(table)
    return (
        select_table_rows(logs[log.name], table, *EDIT_ORDER, "is_delete")
        if log is CATALOG_EDITS
        else logs[log.name]
    )


def apply_table_edits(table: Table, source: Tables, logs: Tables) -> DataFrame:
    """Return a source table with its edits applied, without cascading changes or checking constraints."""
    return apply_change_log(
        source[table.name], get_table_edits(table, logs), table.key, EDIT_ORDER
    )


def apply_edit_logs(
    spark: SparkSession,
    logs: str | Tables,
    source: str,
    tables: Sequence[Table] = EDITED_TABLES,
) -> Snapshot:
    """Apply the logs to the store at ``source``. Readers see the previous snapshot until all tables are committed.

    The store tracks the latest applied edit per key, including deletes, and ignores older edits that arrive in
    later runs. A log can therefore be applied idempotently, in separate batches and in any order.
    """
    logs = open_tables(spark, logs)
    store = TableStore(spark, source)
    with ScratchScope(), store.change() as txn:

        def update_table(table: Table) -> None:
            write_edits(
                txn,
                table,
                materialize(
                    get_latest_unapplied_edits(txn, table, get_table_edits(table, logs))
                ),
            )

        map_concurrently(spark, update_table, tables)
    return store.snapshot()


def get_latest_unapplied_edits(
    source: Tables, table: Table, edits: DataFrame
) -> DataFrame:
    """Return the latest edit for each key of ``table``, unless a newer one was already applied to the source."""
    latest_df = last_per_key(
        edits.dropna(subset=list(table.key)), table.key, EDIT_ORDER
    )
    if (
        applied_edits_name := model.define_applied_edits_table(table).name
    ) not in source:
        return latest_df
    applied_df = source[applied_edits_name].select(
        *table.key, F.struct(*EDIT_ORDER).alias("applied")
    )
    should_apply = F.isnull("applied") | (F.struct(*EDIT_ORDER) >= F.col("applied"))
    return (
        latest_df.join(applied_df, list(table.key), "left")
        .where(should_apply)
        .select(*latest_df.columns)
    )


def write_edits(source: Transaction, table: Table, deciding: DataFrame) -> None:
    """Rewrite the buckets affected by the edits in ``deciding`` (at most one per key) and record them as applied."""
    applied_edits_table = model.define_applied_edits_table(table)
    source.ensure(applied_edits_table)

    def merge_into(table_name: str, df: DataFrame) -> None:
        if affected_buckets := source.partitions_of(table_name, deciding):
            rewrite_buckets(source, table_name, affected_buckets, deciding, df)

    run_concurrently(
        source.spark,
        lambda: merge_into(table.name, deciding.where("NOT is_delete")),
        lambda: merge_into(applied_edits_table.name, deciding),
    )


def build_current_source(inputs: Tables) -> Tables:
    """Return the seven source tables as views over ``inputs``, with the edit logs and play feed applied.

    This lets a load catch up from old extracts plus logs without a stored copy of the source. Plays
    from the feed are not validated, since the load skips any that it can't resolve.
    """

    def build_view(name: str) -> DataFrame:
        if name == "play_history":
            return extend_play_history(inputs["play_feed"], inputs[name])
        return apply_table_edits(model.INPUT_TABLES[name], inputs, inputs)

    return LazyViews((table.name for table in model.SOURCE_TABLES), build_view)
