"""Load the two fact tables. Each loader writes its table within an open warehouse transaction."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.functions.dates import timestamp_ntz_literal, month_key
from playmart.operators.changes import diff_rows
from playmart.operators.parcels import PartitionBuckets
from playmart.operators.skipping import collect_day_keys, prune_by_days
from playmart.scratch import materialize
from playmart.sources.keys import KeyPolicy
from playmart.sources.model import PLAY_KEY_COLUMNS, PLAY_HISTORY, PLAYLIST_SONG
from playmart.sources.rewrite import rewrite_buckets
from playmart.sources.store import Transaction, Snapshot
from playmart.sources.table import BUCKET, MONTH_KEY
from playmart.warehouse import ledger
from playmart.warehouse.ledger import PlayChanges, PlayScan
from playmart.warehouse.lookups import (
    fact_month_key,
    play_facts,
    get_plays_with_source_ids,
    build_play_facts,
    find_unloaded_plays,
    with_surrogate_key,
)
from playmart.warehouse.run import LoadRun
from playmart.warehouse.schema import FACT_PLAY_HISTORY, FACT_PLAYLIST_SONG


def load_playlist_entries(warehouse: Transaction, run: LoadRun) -> None:
    """Sync playlist entries from the source without shuffling existing rows, rewriting only changed buckets."""
    table_name = FACT_PLAYLIST_SONG.name
    key_columns = list(FACT_PLAYLIST_SONG.key)
    source_entries = run.source["playlist_song"].select("playlist_id", "song_id")
    entries = with_surrogate_key(
        warehouse, with_surrogate_key(warehouse, source_entries, "playlist"), "song"
    ).select(*key_columns)
    if not warehouse.has_files(table_name):
        warehouse.create(FACT_PLAYLIST_SONG)
        bucket_expr = warehouse.layout(table_name).partitioning[BUCKET]
        # Source ids spread across buckets as evenly as surrogate keys, and counting them needs no lookup.
        buckets = PartitionBuckets.of(
            source_entries.toDF(*key_columns).select(bucket_expr)
        )
        entries = (
            run.keys.admit_in_lots(entries, buckets, bucket_expr)
            if buckets
            else run.keys.admit(entries, PLAYLIST_SONG)
        )
        warehouse.append(
            table_name,
            entries.withColumn("updated_dt", timestamp_ntz_literal(run.at)),
            arranged=bool(buckets),
        )
        return
    entries = entries.repartition(warehouse.layout(table_name).buckets, *key_columns)
    with warehouse.read_bucketed(table_name) as existing:
        # Duplicates of existing entries don't affect the diff, so only new entries need deduplication.
        changes = diff_rows(existing.select(*key_columns), entries, key_columns).select(
            *key_columns, "change"
        )
        changes = materialize(run.keys.admit(changes, PLAYLIST_SONG))
    if affected_partitions := warehouse.partitions_of(table_name, changes):
        inserts = changes.where("change = 'inserted'").withColumn(
            "updated_dt", timestamp_ntz_literal(run.at)
        )
        rewrite_buckets(warehouse, table_name, affected_partitions, changes, inserts)


def load_plays(warehouse: Transaction, run: LoadRun) -> None:
    """Append source plays missing from the fact table, including late arrivals of any age.

    After the initial load, only plays not covered by the ledger are read and compared with the fact table.
    """
    keys_checked = run.keys is KeyPolicy.REFUSE
    warehouse.ensure(FACT_PLAY_HISTORY, *ledger.TABLES)
    if not any(
        warehouse.has_files(table.name) for table in (FACT_PLAY_HISTORY, *ledger.TABLES)
    ):
        unloaded = run.plays
        scan = PlayScan.of(warehouse, run.plays, run.play_folders)
        tasks = [partial(ledger.record_scan, warehouse, scan, scan.fingerprints())]
    else:
        changes = run.play_changes
        tasks = (
            [partial(ledger.record_scan, warehouse, changes.scan, changes.fingerprints)]
            if changes
            else []
        )
        unloaded, released = run_concurrently(
            warehouse.spark,
            lambda: (
                _find_unloaded_plays(warehouse, changes)
                if changes and changes.days
                else None
            ),
            lambda: ledger.get_released_plays(warehouse),
        )
        keys_checked |= unloaded is None and ledger.keys_were_checked(warehouse)
        if released is not None:
            unloaded = _union_released_plays(warehouse, run.plays, released, unloaded)
    if unloaded is not None:
        tasks += [
            partial(_append_plays, warehouse, run, unloaded),
            partial(ledger.record_waiting, warehouse, unloaded),
        ]
    run_concurrently(warehouse.spark, *tasks)
    ledger.record_load(warehouse, keys_checked)


def _append_plays(warehouse: Transaction, run: LoadRun, plays: DataFrame) -> None:
    if buckets := PartitionBuckets.of(plays.select(month_key("play_date"))):
        keys = play_facts(warehouse, plays, run.at).select(
            "play_date_key", "listener_key", "song_key"
        )
        facts = build_play_facts(
            run.keys.admit_in_lots(keys, buckets, fact_month_key()), run.at
        )
    else:
        facts = play_facts(warehouse, run.keys.admit(plays, PLAY_HISTORY), run.at)
    warehouse.append(FACT_PLAY_HISTORY.name, facts, arranged=bool(buckets))


def _find_unloaded_plays(warehouse: Snapshot, changes: PlayChanges) -> DataFrame:
    """Return the candidate plays that are missing from the fact table.

    Plays are matched on source ids rather than surrogate keys: a future-dated play resolves
    to a different version once its listener changes, and would otherwise be loaded twice.
    """
    existing = warehouse.read_days(FACT_PLAY_HISTORY.name, changes.dated_days)
    month_expr = month_key("play_date")
    key_columns = ("play_date", "listener_id", "song_id")
    # Avoid an anti join: Spark would push it below the cell filter and shuffle unchanged cells too.
    loaded = changes.in_changed_cells(
        get_plays_with_source_ids(warehouse, existing)
    ).selectExpr(*key_columns, "1L AS facts")
    combined = loaded.union(changes.due.selectExpr(*key_columns, "0L"))
    buckets = PartitionBuckets.of(
        existing.select(MONTH_KEY).union(changes.due.select(month_expr))
    )
    fact_counts = (
        buckets.add_up(combined, month_expr, "facts")
        if buckets
        else combined.groupBy(*key_columns).agg(F.expr("sum(facts) AS facts"))
    )
    return materialize(fact_counts.where("facts = 0").select(*PLAY_KEY_COLUMNS))


def _union_released_plays(
    warehouse: Snapshot,
    plays: DataFrame,
    released: DataFrame,
    unloaded: DataFrame | None,
) -> DataFrame:
    """Add ``released`` plays to ``unloaded``, except those deleted from the source or loaded by a streaming job."""
    day_keys = collect_day_keys(released, "play_date")
    candidates = materialize(
        prune_by_days(plays, "play_date", day_keys).join(
            released, PLAY_KEY_COLUMNS, "left_semi"
        )
    )
    missing = find_unloaded_plays(
        warehouse, candidates, warehouse.read_days(FACT_PLAY_HISTORY.name, day_keys)
    )
    return materialize(
        missing
        if unloaded is None
        else missing.unionByName(unloaded.join(released, PLAY_KEY_COLUMNS, "left_anti"))
    )
