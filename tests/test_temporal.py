import random
from datetime import datetime, time, timedelta

import pytest

from playmart.operators.scd import HISTORY_END, HISTORY_START, replay_versions
from playmart.operators.temporal import (
    join_next_event,
    join_version_on_day,
    label_sessions,
)
from tests.support import at, make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

START = at("2024-08-01")
MINUTE = timedelta(minutes=1)


@pytest.mark.parametrize("changes", [3, 300], ids=["calm", "busy"])
def test_events_join_to_version_valid_at_midnight(spark, changes):
    rng = random.Random(changes)
    versions = [(3, 1, HISTORY_START, HISTORY_END)]
    for key, count in ((1, changes), (2, 2)):
        starts = [
            HISTORY_START,
            *sorted(
                START + timedelta(hours=12 * rng.randrange(700)) for _ in range(count)
            ),
        ]
        ends = [*(start - MINUTE for start in starts[1:]), HISTORY_END]
        versions += [
            (key, version_no, *interval)
            for version_no, interval in enumerate(zip(starts, ends), start=1)
        ]
    days = [
        START.date() + timedelta(days=offset)
        for offset in (-9000, -8979, *range(-40, 400), 19876, 19877)
    ]
    events = [(key, day) for key in (1, 2, 3, 4) for day in days]

    joined_df = join_version_on_day(
        make_df(spark, "m bigint, day date", events),
        make_df(
            spark,
            "m bigint, version_no int, from_dt timestamp_ntz, to_dt timestamp_ntz",
            versions,
        ),
        "m",
        "day",
    )
    assert collect_sorted_rows(joined_df, "m", "day", "version_no") == [
        (key, day, version_no)
        for key, day in events
        for dim_key, version_no, start, end in versions
        if dim_key == key and start <= datetime.combine(day, time()) <= end
    ]


@pytest.mark.usefixtures("either_ordering")
def test_replay_creates_version_for_each_attribute_change(spark):
    edits = [
        (1, "c", at("2024-03-01 10:00:20"), 4),
        (1, "a", at("2024-02-01"), 1),
        (1, "b", at("2024-03-01 10:00:20"), 3),
        (1, "b", at("2024-03-01 10:00:20"), 3),
        (1, "a", at("2024-04-01 23:59:30"), 2),
        (2, "only edited", at("2024-05-01"), 5),
    ]
    versions_df = replay_versions(
        make_df(spark, "m bigint, v string", [(1, "a")]),
        make_df(spark, "m bigint, v string, t timestamp_ntz, id bigint", edits),
        "m",
        ["v"],
        ["t", "id"],
    )
    assert collect_sorted_rows(
        versions_df, "m", "version_no", "v", "from_dt", "to_dt", "is_current"
    ) == [
        (1, 1, "a", HISTORY_START, at("2024-03-01 09:59"), False),
        (1, 2, "b", at("2024-03-01 10:00"), at("2024-03-01 09:59"), False),
        (1, 3, "c", at("2024-03-01 10:00"), at("2024-04-01 23:59"), False),
        (1, 4, "a", at("2024-04-02 00:00"), HISTORY_END, True),
        (2, 1, "only edited", HISTORY_START, HISTORY_END, True),
    ]


@pytest.mark.usefixtures("either_ordering")
def test_next_event_matches_brute_force(spark):
    rng = random.Random(5)
    probes = [
        (probe_id, rng.choice([1, 1, 1, 2, 3]), START + MINUTE * rng.randrange(300))
        for probe_id in range(150)
    ]
    events = [
        (rng.choice([1, 1, 2]), START + MINUTE * rng.randrange(300)) for _ in range(60)
    ]
    joined_df = join_next_event(
        make_df(spark, "id bigint, k bigint, asked timestamp_ntz", probes),
        make_df(spark, "k bigint, happened timestamp_ntz", events),
        ["k"],
        "asked",
        "happened",
        5 * MINUTE,
    )
    assert collect_sorted_rows(joined_df, "id", "happened") == [
        (
            probe_id,
            min(
                (
                    ts
                    for k, ts in events
                    if k == key and probe_ts <= ts <= probe_ts + 5 * MINUTE
                ),
                default=None,
            ),
        )
        for probe_id, key, probe_ts in probes
    ]


def test_session_gap_threshold_is_inclusive(spark):
    timestamps = [
        at("1969-12-31 23:50"),
        at("1970-01-01 00:20"),
        at("1970-01-01 00:21"),
        at("1970-01-01 00:51:00.000001"),
        at("1970-01-01 01:00"),
    ]
    events_df = make_df(
        spark,
        "k bigint, t timestamp_ntz",
        [*((1, ts) for ts in timestamps), (2, timestamps[2])],
    )
    session_starts = collect_sorted_rows(
        label_sessions(events_df, "k", "t", 30 * MINUTE), "k", "session_start"
    )
    assert session_starts == [(1, timestamps[0])] * 3 + [(1, timestamps[3])] * 2 + [
        (2, timestamps[2])
    ]
