"""Backfill missed nightly loads in a single pass, reproducing the result of each load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.ingest.edit_logs import get_table_edits
from playmart.ingest.play_feed import with_play_date
from playmart.operators.relational import anti_join_stored, skew_join, union_all
from playmart.scratch import ScratchScope, materialize
from playmart.sources.extracts import open_tables
from playmart.sources.model import LISTENER, PLAY_KEY_COLUMNS, PLAY_HISTORY, SONG
from playmart.sources.store import TableStore
from playmart.sources.table import Table, Tables
from playmart.warehouse.calendar import is_loadable

CAUGHT_UP_PLAYS = Table(
    "caught_up_plays", {**PLAY_HISTORY.columns, "load_date": "date"}
)


def catch_up(spark: SparkSession, inputs: str | Tables, store_path: str) -> DataFrame:
    """Write each new play in the feed with the date on which it would have been loaded.

    There is one load for each day on which the feed received events. A play is pending until it has been
    received and both its listener and its song exist, either in the source or in an edit log.

    Returns:
        Play counts per ``load_date``: ``loaded``, ``late`` (a subset of ``loaded``) and still ``waiting``.
    """
    inputs = open_tables(spark, inputs)
    with ScratchScope() as scope, TableStore(spark, store_path).change() as txn:
        schedule = materialize(_build_load_schedule(inputs["play_feed"]))
        plays = materialize(
            _with_ready_date(inputs).join(
                _map_to_next_load_date(schedule), "ready_date", "left"
            )
        )
        txn.create(CAUGHT_UP_PLAYS)
        txn.append(CAUGHT_UP_PLAYS.name, plays.where("load_date IS NOT NULL"))
        return scope.keep(
            _count_per_load_date(schedule, plays, txn[CAUGHT_UP_PLAYS.name])
        )


def _with_ready_date(inputs: Tables) -> DataFrame:
    events = (
        with_play_date(inputs["play_feed"])
        .dropna(subset=PLAY_KEY_COLUMNS)
        .where(is_loadable("play_date"))
    )
    received_plays = events.groupBy(*PLAY_KEY_COLUMNS).agg(
        F.expr("date(min(received_at)) AS received_date")
    )
    plays = anti_join_stored(received_plays, inputs["play_history"], PLAY_KEY_COLUMNS)
    for table in (LISTENER, SONG):
        plays = skew_join(
            plays, _get_first_seen_dates(inputs, table), table.key, "left"
        )
    parents_exist_expr = "listener_since IS NOT NULL AND song_since IS NOT NULL"
    ready_date_expr = f"if({parents_exist_expr}, greatest(received_date, listener_since, song_since), NULL) AS ready_date"
    return plays.selectExpr(*PLAY_KEY_COLUMNS, "received_date", ready_date_expr)


def _get_first_seen_dates(inputs: Tables, table: Table) -> DataFrame:
    existing = inputs[table.name].selectExpr(*table.key, "DATE '0001-01-01' AS since")
    upserts = (
        get_table_edits(table, inputs)
        .where("NOT is_delete")
        .selectExpr(*table.key, "date(edited_at) AS since")
    )
    return (
        existing.union(upserts)
        .groupBy(*table.key)
        .agg(F.expr(f"min(since) AS {table.name}_since"))
    )


def _build_load_schedule(feed: DataFrame) -> DataFrame:
    """Return each ``load_date`` with its ``night_no``, the ``last_night_no`` and the ``idle_days`` before it."""
    load_dates = (
        feed.selectExpr("date(received_at) AS day")
        .distinct()
        .selectExpr("sort_array(collect_list(day)) AS days")
    )
    return load_dates.selectExpr(
        "days", "posexplode(days) AS (night_no, load_date)"
    ).selectExpr(
        "load_date",
        "night_no",
        "size(days) - 1 AS last_night_no",
        "coalesce(datediff(load_date, get(days, night_no - 1)) - 1, 0) AS idle_days",
    )


def _map_to_next_load_date(schedule: DataFrame) -> DataFrame:
    """Map every ``ready_date`` up to the last load to the first load on or after it."""
    offsets = schedule.selectExpr(
        "load_date", "night_no", "explode(sequence(0, idle_days)) AS days"
    )
    return offsets.selectExpr(
        "date_sub(load_date, days) AS ready_date", "load_date", "night_no AS load_no"
    )


def _count_per_load_date(
    schedule: DataFrame, plays: DataFrame, loaded_plays: DataFrame
) -> DataFrame:
    """Count plays per load date, pre-aggregating by wait interval before exploding to one row per load."""
    wait_intervals = (
        plays.groupBy(F.col("received_date").alias("load_date"), "load_no")
        .count()
        .join(schedule, "load_date")
    )
    night_no_expr = (
        "explode(sequence(night_no, coalesce(load_no - 1, last_night_no))) AS night_no"
    )
    waiting_counts = wait_intervals.where("NOT load_no <=> night_no").selectExpr(
        night_no_expr, "count AS waiting"
    )
    counts = union_all(
        [
            schedule.join(waiting_counts, "night_no", "left"),
            loaded_plays.selectExpr(
                "load_date", "1 AS loaded", "int(play_date < load_date) AS late"
            ),
        ]
    )
    agg_exprs = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("loaded", "late", "waiting")
    )
    return counts.groupBy("load_date").agg(*agg_exprs)
