"""Tests for late events, crashes and restarts in the streaming jobs. Names and emails are synthetic."""

import random
import shutil
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from playmart.errors import InputRefused
from playmart.plans import streams_sql
from playmart.plans.dates import LAST_LOGGED_DAY
from playmart.sources.model import INPUT_TABLES
from playmart.sources.store import BUCKETS_SETTING
from playmart.streaming.activity import AddedThenPlayedStream, SessionsStream
from playmart.streaming.edits import ListenerVersionsStream, PlaylistMirrorStream
from playmart.streaming.plays import (
    DailyGenrePlaysStream,
    FactPlaysStream,
    TopSongsStream,
)
from playmart.warehouse.load import load_warehouse
from tests.awkward_inputs import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    day,
    make_df,
    make_inputs,
    collect_sorted_rows,
    write_inputs,
)

NOON = at("2025-06-20 12:00")


@pytest.fixture
def deliver(spark, tmp_path):
    """Append events to the landing directory, run the job on all available input, and return its result."""

    def run(job, **events):
        for name, rows in events.items():
            make_df(spark, INPUT_TABLES[name].ddl, rows).write.mode("append").parquet(
                f"{tmp_path}/landing/{name}"
            )
        job.start(f"{tmp_path}/landing").awaitTermination()
        return job.result()

    return run


@pytest.mark.parametrize(
    ("kind", "options", "sql"),
    [
        (ListenerVersionsStream, {}, streams_sql.STREAM_LISTENER_VERSIONS),
        (PlaylistMirrorStream, {}, streams_sql.STREAM_PLAYLIST_MIRROR),
        (DailyGenrePlaysStream, {}, streams_sql.STREAM_DAILY_GENRE_PLAYS),
        (
            TopSongsStream,
            {"as_of": LAST_LOGGED_DAY},
            streams_sql.STREAM_TOP_SONGS_LAST_MONTH,
        ),
        (SessionsStream, {}, streams_sql.STREAM_LISTENING_SESSIONS),
        (AddedThenPlayedStream, {}, streams_sql.STREAM_ADDED_THEN_PLAYED),
    ],
    ids=["versions", "mirror", "genres", "chart", "sessions", "follow-up"],
)
def test_result_matches_sql_with_out_of_order_and_duplicate_events(
    spark, tmp_path, deliver, kind, options, sql
):
    tables = make_edge_case_tables(seed=5)
    rng = random.Random(5)
    extracts_dir = write_inputs(tmp_path / "extracts", **tables)
    job = kind(spark, extracts_dir, tmp_path / "store", **options)
    shuffled = {
        table.name: rng.sample(tables[table.name], len(tables[table.name]))
        for table in kind.INPUTS
    }
    deliver(job, **{name: rows[::2] for name, rows in shuffled.items()})
    result_df = deliver(
        job, **{name: rows[1::2] + rows[::6] for name, rows in shuffled.items()}
    )
    assert_matches_sql(result_df.toArrow(), extracts_dir, sql)


@pytest.mark.parametrize(
    "crash_after",
    ["_apply", "apply_batch"],
    ids=["before publishing", "after publishing"],
)
def test_events_are_applied_exactly_once_after_crash(
    spark, tmp_path, deliver, monkeypatch, crash_after
):
    source = make_inputs(
        spark,
        listener=[(1, "Bo", None, day("2025-01-01"))],
        song=[(1, "Intro", None, None)],
        play_history=[(1, 1, day("2025-06-01"))],
    )
    root = (
        load_warehouse(
            spark, source, tmp_path / "warehouse", tables=["fact_play_history"]
        )
        .loaded()
        .root
    )
    timestamps = [NOON, NOON, at("2025-06-01 08:00"), at("1970-01-01"), None]
    events = [
        (9, 0, 1, NOON, NOON),
        *((event_id, 1, 1, ts, NOON) for event_id, ts in enumerate(timestamps)),
    ]

    failing_job = FactPlaysStream(spark, source, root)
    original_method = getattr(failing_job, crash_after)
    monkeypatch.setattr(
        failing_job, crash_after, lambda *args: (original_method(*args), 1 / 0)
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        deliver(failing_job, play_feed=events)

    restarted_job = FactPlaysStream(spark, source, root)
    assert collect_sorted_rows(deliver(restarted_job), "play_date_key") == [
        (20250601,),
        (20250620,),
    ]
    quarantine_df = restarted_job.store.snapshot()["play_feed_quarantine"]
    assert collect_sorted_rows(quarantine_df, "event_id", "verdict") == [
        (3, "out_of_range"),
        (4, "missing"),
        (9, "orphan"),
    ]


def test_new_checkpoint_is_rejected_instead_of_skipping_a_batch(
    spark, tmp_path, deliver
):
    deliver(
        PlaylistMirrorStream(spark, make_inputs(spark), tmp_path / "store"),
        entry_edits=[(1, NOON, False, 1, 1)],
    )
    shutil.copytree(
        tmp_path / "store", tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    job = PlaylistMirrorStream(spark, make_inputs(spark), tmp_path / "copy")
    with pytest.raises(InputRefused, match="does not match"):
        deliver(job, entry_edits=[(2, NOON, False, 1, 2)])
    job.accept_new_checkpoint()
    assert collect_sorted_rows(deliver(job)) == [(1, 1, NOON), (1, 2, NOON)]


def test_many_batches_match_sql_with_bounded_folders_and_skip_unaffected_buckets(
    spark, tmp_path, deliver, configure
):
    configure({BUCKETS_SETTING: "24"})
    rng = random.Random(8)
    pairs = [(playlist_id, playlist_id**2 % 99_991) for playlist_id in range(20_000)]
    job = PlaylistMirrorStream(
        spark, make_inputs(spark, playlist_song=pairs), tmp_path / "store"
    )
    deliver(job, entry_edits=[])
    before = job.store.snapshot()
    affected_buckets = before.partitions_of(
        job.NAME, make_inputs(spark, playlist_song=pairs[:30])["playlist_song"]
    )
    unaffected_folders = set(before.folders(job.NAME)) - set(
        before.folders(job.NAME, affected_buckets)
    )
    timestamps = [
        NOON + timedelta(minutes=minutes) for minutes in rng.sample(range(999), 160)
    ]
    edits = [
        (edit_id, ts, rng.random() < 0.5, *rng.choice(pairs[:30]))
        for edit_id, ts in enumerate(timestamps)
    ]
    for batch in range(40):
        job.apply_batch(
            make_df(spark, INPUT_TABLES["entry_edits"].ddl, edits[batch::40]), batch + 1
        )

    after = job.store.snapshot()
    extracts_dir = write_inputs(
        tmp_path / "extracts", playlist_song=pairs, entry_edits=edits
    )
    assert_matches_sql(
        job.result().toArrow(), extracts_dir, streams_sql.STREAM_PLAYLIST_MIRROR
    )
    assert all(len(after.folders(name)) <= 24 for name in after)
    assert unaffected_folders and unaffected_folders < set(after.folders(job.NAME))


def test_partition_is_compacted_after_exceeding_max_writes(
    spark, tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr("playmart.streaming.job.MAX_WRITES", 2)
    job = DailyGenrePlaysStream(spark, make_inputs(spark), tmp_path / "store")
    for listener_id, expected_writes in enumerate([1, 2, 1], start=1):
        deliver(job, play_feed=[(listener_id, listener_id, 1, NOON, NOON)])
        assert job.store.snapshot().partitions("genre_plays") == {
            "month_key=202506": expected_writes
        }
    assert job.store.snapshot()["genre_plays"].count() == 3


def test_top_songs_evicts_expired_month_partitions(spark, tmp_path, deliver):
    source = make_inputs(
        spark,
        artist=[(1, "Ada")],
        song=[(1, "Old", 1, None), (2, "New", 1, None)],
        play_history=[(listener_id, 1, day("2025-05-25")) for listener_id in range(3)],
    )
    june_job, july_job = (
        TopSongsStream(spark, source, tmp_path / "store", day(f"2025-0{month}-15"), k=1)
        for month in (6, 7)
    )
    assert collect_sorted_rows(
        deliver(june_job, play_feed=[(1, 1, 2, NOON, NOON)])
    ) == [("Old", "Ada", 3)]
    assert collect_sorted_rows(
        deliver(july_job, play_feed=[(2, 2, 2, NOON, NOON)])
    ) == [("New", "Ada", 2)]
    assert july_job.store.snapshot().months("charted_plays") == {202506}


def test_late_event_merges_two_sessions(spark, tmp_path, deliver):
    job = SessionsStream(spark, {}, tmp_path / "store")
    late_ts = at("2025-06-20 12:30")
    end_ts = at("2025-06-20 13:00")
    assert (
        deliver(job, play_feed=[(1, 1, 7, NOON, NOON), (2, 1, 7, end_ts, NOON)]).count()
        == 2
    )
    assert collect_sorted_rows(deliver(job, play_feed=[(3, 1, 8, late_ts, NOON)])) == [
        (1, NOON, end_ts, 3, 2)
    ]


def test_session_spanning_months_is_extended_without_splitting(
    spark, tmp_path, deliver
):
    timestamps = [
        at("2025-05-30 22:00") + timedelta(minutes=30 * step) for step in range(120)
    ]
    events = [(step, 1, step % 3, ts, NOON) for step, ts in enumerate(timestamps)]
    job = SessionsStream(spark, {}, tmp_path / "store")
    deliver(job, play_feed=events[1:-1])
    deliver(job, play_feed=events[-2:])
    job.store.compact()
    assert collect_sorted_rows(deliver(job, play_feed=events[:1])) == [
        (1, timestamps[0], timestamps[-1], 120, 3)
    ]


def get_rewritten_partitions(job, before):
    """Return the partitions, across the job's tables, with a folder replaced or removed since snapshot ``before``."""
    after = job.store.snapshot()
    return {
        folder.rpartition("/")[2]
        for name in after
        for folder in set(before.folders(name)) - set(after.folders(name))
    }


def test_rewrites_only_partitions_with_extended_sessions(spark, tmp_path, deliver):
    job = SessionsStream(spark, {}, tmp_path / "store")
    timestamps = [NOON + timedelta(days=n) for n in range(3)]
    deliver(
        job,
        play_feed=[
            (event_id, 1, 7, ts, NOON) for event_id, ts in enumerate(timestamps)
        ],
    )
    before = job.store.snapshot()
    beyond_gap_ts = timestamps[0] + timedelta(minutes=30, microseconds=1)
    within_gap_ts = timestamps[1] - timedelta(minutes=30)
    sessions_df = deliver(
        job, play_feed=[(8, 1, 7, beyond_gap_ts, NOON), (9, 1, 8, within_gap_ts, NOON)]
    )
    assert collect_sorted_rows(sessions_df.drop("listener_id")) == [
        (timestamps[0], timestamps[0], 1, 1),
        (beyond_gap_ts, beyond_gap_ts, 1, 1),
        (within_gap_ts, timestamps[1], 2, 2),
        (timestamps[2], timestamps[2], 1, 1),
    ]
    assert get_rewritten_partitions(job, before) == {"day_key=20250621"}


def test_existing_session_tables_keep_monthly_partitioning(spark, tmp_path, deliver):
    monthly_job = SessionsStream(spark, {}, tmp_path / "store")
    later_ts = at("2025-06-20 12:10")
    monthly_job._SESSIONS, monthly_job._INDEX = (
        replace(table, daily=False)
        for table in (monthly_job._SESSIONS, monthly_job._INDEX)
    )
    deliver(monthly_job, play_feed=[(1, 1, 7, NOON, NOON)])
    job = SessionsStream(spark, {}, tmp_path / "store")
    assert collect_sorted_rows(deliver(job, play_feed=[(2, 1, 7, later_ts, NOON)])) == [
        (1, NOON, later_ts, 2, 1)
    ]
    assert job.store.snapshot().months(job.NAME) == {202506}


def test_rewrites_only_partitions_with_played_or_redelivered_additions(
    spark, tmp_path, deliver
):
    job = AddedThenPlayedStream(
        spark, make_inputs(spark, playlist=[(1, "Mix", 5)]), tmp_path / "store"
    )
    edits = [(n, NOON + timedelta(days=n), False, 1, 10 + n) for n in range(4)]
    deliver(job, entry_edits=edits, play_feed=[])
    before = job.store.snapshot()
    played_at = at("2025-06-22 08:00")
    result_df = deliver(
        job,
        entry_edits=[(9, NOON, False, 1, 19), edits[3]],
        play_feed=[(1, 5, 11, played_at, NOON)],
    )
    assert collect_sorted_rows(result_df, "edit_id", "first_played_at") == [
        (0, None),
        (1, played_at),
        (2, None),
        (3, None),
        (9, None),
    ]
    assert get_rewritten_partitions(job, before) == {
        "day_key=20250621",
        "day_key=20250623",
    }


def test_late_edit_backdates_listener_version(spark, tmp_path, deliver):
    join_date = day("2025-01-01")
    earlier_ts = at("2025-02-01 09:00")
    job = ListenerVersionsStream(
        spark,
        make_inputs(spark, listener=[(1, "Bo", None, join_date)]),
        tmp_path / "store",
    )
    deliver(job, listener_edits=[(1, NOON, False, 1, "Cy", None, join_date)])
    versions_df = deliver(
        job, listener_edits=[(2, earlier_ts, False, 1, "Cy", None, join_date)]
    )
    assert collect_sorted_rows(
        versions_df.where("version_no > 1"), "version_no", "listener_name", "from_dt"
    ) == [(2, "Cy", earlier_ts)]


def test_older_insert_does_not_override_newer_delete(spark, tmp_path, deliver):
    job = PlaylistMirrorStream(
        spark, make_inputs(spark, playlist_song=[(1, 1), (1, 2)]), tmp_path / "store"
    )
    deliver(job, entry_edits=[(1, NOON, True, 1, 1)])
    assert collect_sorted_rows(
        deliver(job, entry_edits=[(2, at("2025-06-19"), False, 1, 1)])
    ) == [(1, 2, None)]
