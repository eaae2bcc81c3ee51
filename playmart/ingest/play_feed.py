"""Ingest the raw play event feed, deduplicated to one play per listener, song and day."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.errors import InputRefused
from playmart.operators.constraints import has_null
from playmart.operators.relational import (
    anti_join_stored,
    flag_matches,
    union_all,
    null_safe_anti_join,
)
from playmart.operators.skipping import collect_day_keys, prune_by_bitmap
from playmart.scratch import ScratchScope, materialize
from playmart.sources.model import PLAY_KEY_COLUMNS, PLAY_FEED
from playmart.sources.store import Transaction, TableStore
from playmart.sources.table import Table

FEED_QUARANTINE = Table(
    "play_feed_quarantine", {**PLAY_FEED.columns, "verdict": "string"}
)


def with_play_date(feed: DataFrame) -> DataFrame:
    """Add ``play_date``, the event date according to the device's clock."""
    return feed.selectExpr("*", "date(played_at) AS play_date")


def deduplicate_plays(feed: DataFrame) -> DataFrame:
    """Return the distinct plays in the feed. Resent events and same-day replays count once."""
    return with_play_date(feed).select(*PLAY_KEY_COLUMNS).dropna().distinct()


def extend_play_history(feed: DataFrame, play_history: DataFrame) -> DataFrame:
    """Return ``play_history`` plus the feed's new plays, without validating their ids or dates."""
    return play_history.unionByName(
        materialize(_find_new_plays(materialize(deduplicate_plays(feed)), play_history))
    )


def _find_new_plays(plays: DataFrame, history: DataFrame) -> DataFrame:
    """Return the ``plays`` not in ``history``. At any batch size, only candidate matches in history are shuffled."""
    return plays.join(
        prune_by_bitmap(history, plays, "play_date", "listener_id", "song_id"),
        PLAY_KEY_COLUMNS,
        "left_anti",
    )


def append_unchecked(spark: SparkSession, feed: DataFrame, source: str) -> None:
    """Append new plays without validation. Warehouse loads defer them until their listener and song exist."""
    with ScratchScope(), TableStore(spark, source).change() as change:
        plays = materialize(deduplicate_plays(feed))
        history = change.read_days("play_history", collect_day_keys(plays, "play_date"))
        change.append("play_history", _find_new_plays(plays, history))


def validate_events(
    feed: DataFrame, listeners: DataFrame, songs: DataFrame
) -> DataFrame:
    """Add ``play_date`` and a ``verdict``: 'missing', 'orphan', or null if the event is valid."""
    events = flag_matches(
        with_play_date(feed), listeners, ["listener_id"], "has_listener"
    )
    events = flag_matches(events, songs, ["song_id"], "has_song")
    verdict = F.when(has_null(PLAY_KEY_COLUMNS), "missing").when(
        F.expr("NOT (has_listener AND has_song)"), "orphan"
    )
    return events.select(*feed.columns, "play_date", verdict.alias("verdict"))


def ingest_plays(spark: SparkSession, feed: DataFrame, source: str) -> DataFrame:
    """Append the feed's new plays to the stored history, and quarantine invalid events.

    An event's verdict is the first that applies: 'missing' (null id or timestamp), 'orphan' (unknown
    listener or song), 'known' (already stored), 'repeat' (duplicate of an event received earlier)
    or 'accepted'. There is no cutoff for late-arriving plays. Ingestion is idempotent.

    Returns:
        Event counts by received date and verdict.
    """
    with TableStore(spark, source).change() as change:
        change.ensure(FEED_QUARANTINE)

        def write_quarantine(rejected: DataFrame) -> None:
            quarantined = change[FEED_QUARANTINE.name]
            change.append(
                FEED_QUARANTINE.name,
                null_safe_anti_join(rejected, quarantined, list(PLAY_FEED.columns)),
            )

        return _ingest(change, feed, write_quarantine)


def retry_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Reprocess quarantined events, since a listener or song may arrive after its first plays.

    Only events that are still invalid stay in quarantine. Returns the same summary as ``ingest_plays``.
    """
    with TableStore(spark, source).change() as change:
        if "play_history" not in change:
            raise InputRefused(
                f"{source} holds no source tables; for a warehouse, use retry_fact_quarantine"
            )
        change.ensure(FEED_QUARANTINE)
        quarantined = change[FEED_QUARANTINE.name].drop("verdict")
        return _ingest(
            change,
            quarantined,
            lambda rejected: change.replace(FEED_QUARANTINE.name, rejected),
        )


def _ingest(
    change: Transaction, feed: DataFrame, write_quarantine: Callable[[DataFrame], None]
) -> DataFrame:
    with ScratchScope() as scope:
        events = materialize(validate_events(feed, change["listener"], change["song"]))
        events = events.selectExpr("*", "date(received_at) AS received_date")
        valid = events.where("verdict IS NULL")
        history = change.read_days("play_history", collect_day_keys(valid, "play_date"))
        new_plays = materialize(
            anti_join_stored(
                valid.groupBy(*PLAY_KEY_COLUMNS, "received_date").count(),
                history,
                PLAY_KEY_COLUMNS,
            )
        )
        accepted = new_plays.groupBy(*PLAY_KEY_COLUMNS).agg(
            F.min("received_date").alias("received_date")
        )
        summary, *_ = run_concurrently(
            change.spark,
            lambda: scope.keep(_count_verdicts(events, new_plays, accepted)),
            lambda: change.append("play_history", accepted),
            lambda: write_quarantine(events.where("verdict IS NOT NULL")),
        )
    return summary


def _count_verdicts(
    events: DataFrame, new_plays: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Count events by received date and verdict, deriving known = valid - new and repeat = new - accepted."""
    deltas = union_all(
        [
            events.selectExpr(
                "received_date", "coalesce(verdict, 'known') AS verdict", "1L AS events"
            ),
            new_plays.selectExpr(
                "received_date",
                "stack(2, 'known', -count, 'repeat', count) AS (verdict, events)",
            ),
            accepted.selectExpr(
                "received_date",
                "stack(2, 'repeat', -1L, 'accepted', 1L) AS (verdict, events)",
            ),
        ]
    )
    return (
        deltas.groupBy("received_date", "verdict")
        .agg(F.sum("events").alias("row_count"))
        .where("row_count > 0")
    )
