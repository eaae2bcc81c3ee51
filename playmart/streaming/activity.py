"""Streaming jobs that sessionize and join play events by event time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.operators.relational import skew_join
from playmart.operators.skipping import collect_day_keys, semi_join_batch
from playmart.operators.temporal import interval, join_next_event, label_sessions
from playmart.scratch import materialize
from playmart.sources.model import ENTRY_EDITS, PLAY_FEED
from playmart.sources.rewrite import upsert
from playmart.sources.store import Transaction, Snapshot
from playmart.sources.table import Table, Tables
from playmart.streaming.job import StreamJob

SESSION_GAP = timedelta(minutes=30)
FOLLOW_UP_WINDOW = timedelta(hours=24)

_EVENT_COLUMNS = {
    "listener_id": "bigint",
    "song_id": "bigint",
    "played_at": "timestamp_ntz",
}
_EVENTS = Table("play_events", {**_EVENT_COLUMNS, "day": "date"}, dated_by="day")


def _deduplicate_events(feed: DataFrame) -> DataFrame:
    return feed.select(*_EVENT_COLUMNS).dropna().distinct()


def _append_events(txn: Transaction, events: DataFrame) -> None:
    txn.append(_EVENTS.name, events.selectExpr("*", "date(played_at) AS day"))


def _explode_days(start: Column, end: Column) -> Column:
    """Explode the range from ``start`` to ``end``, inclusive, into one row per calendar ``day``."""
    start_date = start.cast("date")
    end_date = end.cast("date")
    offsets = F.sequence(F.lit(0), F.datediff(end_date, start_date))
    return F.explode(
        F.transform(offsets, lambda offset: F.date_add(start_date, offset))
    ).alias("day")


class SessionsStream(StreamJob):
    """Sessionizes each listener's events, ending a session after more than 30 minutes of inactivity.

    A late event can extend a session or merge two, so events are stored along with an index of sessions
    by day. Each batch finds the sessions that its events may extend, reads only those days, and sessionizes
    the events again. It rewrites the day partitions of the affected sessions and appends to the others.
    """

    NAME = "listening_sessions"
    INPUTS = (PLAY_FEED,)

    _SPAN = {
        "listener_id": "bigint",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
    }
    _COUNTS = {"event_count": "bigint", "song_count": "bigint"}
    _SESSIONS = Table(NAME, _SPAN | _COUNTS, dated_by="session_start", daily=True)
    _INDEX = Table("session_days", {**_SPAN, "day": "date"}, dated_by="day", daily=True)

    def _prepare(self, txn: Transaction, source: Tables) -> None:
        txn.ensure(_EVENTS, self._SESSIONS, self._INDEX)

    def _apply(self, txn: Transaction, batch: DataFrame, source: Tables) -> None:
        new_events = _deduplicate_events(batch)
        affected_sessions = self._sessions_near(txn, new_events)
        events = self._events_of(txn, affected_sessions).union(new_events).distinct()
        sessions = materialize(
            label_sessions(events, "listener_id", "played_at", SESSION_GAP)
            .groupBy("listener_id", "session_start")
            .agg(
                F.expr("max(played_at) AS session_end"),
                F.expr("count(*) AS event_count"),
                F.expr("count(DISTINCT song_id) AS song_count"),
            )
        )
        stale_index_keys = self._by_day(affected_sessions).drop("session_end")
        run_concurrently(
            self.spark,
            lambda: _append_events(txn, new_events),
            lambda: upsert(
                txn, self.NAME, affected_sessions.drop("session_end"), sessions
            ),
            lambda: upsert(
                txn, self._INDEX.name, stale_index_keys, self._by_day(sessions)
            ),
        )

    def _sessions_near(self, snapshot: Snapshot, events: DataFrame) -> DataFrame:
        """Return the stored sessions that ``events`` may extend, matching on one time range per listener and hour."""
        gap = interval(SESSION_GAP)
        by_hour = events.groupBy(
            "listener_id", F.expr("date(played_at)"), F.hour("played_at")
        )
        ranges = by_hour.agg(
            (F.min("played_at") - gap).alias("since"),
            (F.max("played_at") + gap).alias("until"),
        )
        ranges_by_day = materialize(
            ranges.select(
                "listener_id",
                "since",
                "until",
                _explode_days(F.col("since"), F.col("until")),
            )
        )
        index = snapshot.read_days(
            self._INDEX.name, collect_day_keys(ranges_by_day, "day")
        )
        overlapping = index.join(ranges_by_day, ["listener_id", "day"]).where(
            "session_end >= since AND session_start <= until"
        )
        return materialize(overlapping.select(*self._SPAN).distinct())

    def _events_of(self, snapshot: Snapshot, sessions: DataFrame) -> DataFrame:
        """Return the stored events of ``sessions``. The gap limits join fan-out to 48 sessions per listener and day."""
        session_days = self._by_day(sessions)
        events = snapshot.read_days(_EVENTS.name, collect_day_keys(session_days, "day"))
        session_events = skew_join(events, session_days, ["listener_id", "day"]).where(
            "played_at BETWEEN session_start AND session_end"
        )
        return session_events.select(*_EVENT_COLUMNS)

    def _by_day(self, sessions: DataFrame) -> DataFrame:
        return sessions.select(
            *self._SPAN, _explode_days(F.col("session_start"), F.col("session_end"))
        )


class AddedThenPlayedStream(StreamJob):
    """Joins each playlist addition to the owner's first play of that song within the next 24 hours.

    Either side may arrive first, so both are stored by date. Each batch joins its new additions, plus stored
    additions that match one of its plays on listener and song. Only the day partitions of those stored
    additions are rewritten.
    """

    NAME = "added_then_played"
    INPUTS = (ENTRY_EDITS, PLAY_FEED)

    _PAIR = ["listener_id", "song_id"]
    _ADDITION = {
        "edit_id": "bigint",
        "playlist_id": "bigint",
        "song_id": "bigint",
        "listener_id": "bigint",
        "edited_at": "timestamp_ntz",
    }
    _ADDITIONS = Table(
        NAME,
        {**_ADDITION, "first_played_at": "timestamp_ntz", "day": "date"},
        dated_by="day",
        daily=True,
    )

    def _prepare(self, txn: Transaction, source: Tables) -> None:
        txn.ensure(_EVENTS, self._ADDITIONS)

    def _apply(self, txn: Transaction, batch: DataFrame, source: Tables) -> None:
        owners = (
            semi_join_batch(source["playlist"], batch, "playlist_id")
            .select("playlist_id", "listener_id")
            .dropna()
        )
        new_additions = skew_join(
            batch.where("NOT is_delete").drop("listener_id"), owners, "playlist_id"
        ).select(*self._ADDITION)
        new_events = _deduplicate_events(batch)
        additions, _ = run_concurrently(
            self.spark,
            lambda: materialize(
                self._additions_before(txn, new_events).union(new_additions).distinct()
            ),
            lambda: _append_events(txn, new_events),
        )
        events = self._events_after(txn, additions).withColumnRenamed(
            "played_at", "first_played_at"
        )
        matched = join_next_event(
            additions,
            events,
            self._PAIR,
            "edited_at",
            "first_played_at",
            FOLLOW_UP_WINDOW,
        )
        day_expr = "date(edited_at) AS day"
        keys = additions.selectExpr("edit_id", day_expr)
        existing_keys = materialize(
            keys.join(txn.read_near(self.NAME, keys), keys.columns, "left_semi")
        )
        upsert(txn, self.NAME, existing_keys, matched.selectExpr("*", day_expr))

    def _result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot[self.NAME].drop("edited_at", "day")

    def _additions_before(self, snapshot: Snapshot, events: DataFrame) -> DataFrame:
        played_at = F.col("played_at")
        return self._partners(
            snapshot,
            self.NAME,
            events,
            played_at - interval(FOLLOW_UP_WINDOW),
            played_at,
        ).select(*self._ADDITION)

    def _events_after(self, snapshot: Snapshot, additions: DataFrame) -> DataFrame:
        edited_at = F.col("edited_at")
        return self._partners(
            snapshot,
            _EVENTS.name,
            additions,
            edited_at,
            edited_at + interval(FOLLOW_UP_WINDOW),
        )

    def _partners(
        self, snapshot: Snapshot, name: str, df: DataFrame, start: Column, end: Column
    ) -> DataFrame:
        """Semi-join a stored table with ``df`` on listener and song, pruning to the days from ``start`` to ``end``."""
        day_keys = collect_day_keys(df.select(_explode_days(start, end)), "day")
        return skew_join(
            snapshot.read_days(name, day_keys),
            df.select(*self._PAIR).distinct(),
            self._PAIR,
            "left_semi",
        )
