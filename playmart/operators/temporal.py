"""Temporal joins and sessionization."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.dates import timestamp_ntz_literal, month_index
from playmart.operators.ordering import OrderedGroups
from playmart.operators.relational import broadcast_if_small, skew_join, union_all
from playmart.scratch import materialize

MAX_VERSIONS_COMPARED = 31
"""Maximum number of candidate versions per event: one for each day of a month."""


def join_version_on_day(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    hashed: bool = False,
) -> DataFrame:
    """Point-in-time join each event to the version of its ``key`` valid at 00:00 on ``date_col``.

    ``versions`` must have a 1-based ``version_no`` and inclusive ``from_dt`` and ``to_dt`` bounds. Unmatched
    events are dropped. If ``hashed`` is set, a shuffle hash join is used to avoid sorting the events.

    A plain range join compares every event with every version of the same key. To avoid this,
    versions that do not span a midnight are filtered out first, and keys with many versions are
    bucketed by month. The join remains an equi-join, so Spark can split skewed partitions.
    """
    date_ranges = versions.withColumns(
        {
            "_first": F.expr("date_add(date(from_dt - INTERVAL 1 MICROSECOND), 1)"),
            "_last": F.expr("date(to_dt)"),
        }
    ).where("_first <= _last")
    join_keys = [key]
    hot_keys = versions.where(F.col("version_no") == MAX_VERSIONS_COMPARED + 1).select(
        key
    )
    if hot_key_count := hot_keys.count():
        ranges_by_key = skew_join(
            date_ranges, broadcast_if_small(hot_keys, hot_key_count), key, "left_semi"
        ).groupBy(key)
        hot_keys = ranges_by_key.agg(
            F.expr("min(_last) AS _calm_until"), F.expr("max(_first) AS _calm_from")
        )
        hot_keys = broadcast_if_small(hot_keys, hot_key_count)
        months = F.explode(F.sequence(_month_bucket("_first"), _month_bucket("_last")))
        date_ranges = materialize(
            skew_join(date_ranges, hot_keys, key, "left").select(
                *date_ranges.columns, months.alias("_month")
            )
        )
        events = skew_join(events, hot_keys, key, "left").select(
            *events.columns, _month_bucket(date_col).alias("_month")
        )
        join_keys.append("_month")
    date_ranges = date_ranges.hint("shuffle_hash") if hashed else date_ranges
    return (
        events.join(date_ranges, join_keys)
        .where(f"{date_col} BETWEEN _first AND _last")
        .drop("_first", "_last", "_month")
    )


def _month_bucket(date_col: str) -> Column:
    """Return the month index of ``date_col``, clamped to the period in which a hot key changed; 0 for other keys."""
    clamped = F.least(F.greatest(date_col, "_calm_until"), "_calm_from")
    return F.when(F.col("_calm_from").isNull(), 0).otherwise(month_index(clamped))


def join_next_event(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    event_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """As-of join each distinct probe row to its key's earliest ``event_time`` at or after ``probe_time``.

    ``event_time`` is null if no event falls within ``tolerance``. Both inputs are unioned into one
    timeline per key, so the cost scales with the sum of their sizes rather than the product.
    """
    timeline = union_all(
        [
            probes.selectExpr("*", f"{probe_time} AS _at", "false AS _is_event"),
            events.selectExpr(*keys, f"{event_time} AS _at", "true AS _is_event"),
        ]
    )
    matched = (
        OrderedGroups.of(
            timeline, keys, ["_at", "_is_event", *probes.drop(*keys).columns]
        )
        .with_following("_next", F.when(F.col("_is_event"), F.col("_at")))
        .rows()
        .where("NOT _is_event")
    )
    within_tolerance = F.col("_next") <= F.col("_at") + interval(tolerance)
    return matched.select(
        *probes.columns, F.when(within_tolerance, F.col("_next")).alias(event_time)
    )


def interval(duration: timedelta) -> Column:
    """Return ``duration`` as an interval literal."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def time_slot(time_col: str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing a ``TIMESTAMP_NTZ`` value."""
    return F.call_function(
        "div", F.col(time_col) - timestamp_ntz_literal(datetime.min), interval(width)
    )


def label_sessions(
    events: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Add ``session_start`` to each event. Inactivity longer than ``gap`` starts a new session.

    A key's events in the same time bucket of width ``gap`` always share a session. The window therefore
    runs over non-empty buckets, which bounds its partition size by the time range rather than the event count.
    """
    bucketed_events = events.withColumn("_slot", time_slot(time_col, gap))
    buckets = bucketed_events.groupBy(key, "_slot").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    window = Window.partitionBy(key).orderBy("_slot")
    is_same_session = F.col("_first") <= F.lag("_last").over(window) + interval(gap)
    session_starts = buckets.withColumn(
        "_start", F.when(is_same_session, None).otherwise(F.col("_first"))
    )
    sessions = session_starts.select(
        key, "_slot", F.max("_start").over(window).alias("session_start")
    )
    return bucketed_events.join(sessions, [key, "_slot"]).drop("_slot")
