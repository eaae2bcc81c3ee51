"""Tests for loading and maintaining the warehouse. Names and emails are synthetic."""

import pytest

from playmart.errors import LoadFailed
from playmart.ingest.edit_logs import build_current_source
from playmart.operators.scd import HISTORY_END, HISTORY_START
from playmart.quality.rules import check_warehouse
from playmart.sources.keys import KeyPolicy
from playmart.warehouse import facts, ledger
from playmart.warehouse.load import load_warehouse
from playmart.warehouse.lookups import get_plays_with_source_ids
from tests.awkward_inputs import make_edge_case_tables
from tests.support import at, collect_snapshot, day, make_inputs, collect_sorted_rows

FIRST = at("2025-06-01 10:00")
SECOND = at("2025-06-10 10:00:31")
THIRD = at("2025-06-20 10:00")
MAY = day("2025-05-20")
SOURCE = {
    "genre": [(1, "Folk")],
    "artist": [(1, "Ada"), (2, "Cy")],
    "song": [(10, "Intro", 1, 1), (20, None, None, None), (30, "Outro", 2, 9)],
    "listener": [(5, "Bo", "bo@x.example", MAY)],
    "playlist": [(7, "Mix", 5)],
    "playlist_song": [(7, 10), (7, 20)],
    "play_history": [(5, 10, MAY)],
}


@pytest.fixture
def load(spark, tmp_path):
    """Load ``SOURCE``, with optional table overrides, into the test warehouse."""

    def run(run_at, *target_tables, **overrides):
        options = {"tables": target_tables} if target_tables else {}
        source = make_inputs(spark, **SOURCE | overrides)
        return load_warehouse(
            spark, source, tmp_path / "warehouse", run_at, **options
        ).loaded()

    return run


def plays(warehouse, *columns):
    plays_df = get_plays_with_source_ids(
        warehouse, warehouse["fact_play_history"], "version_no"
    )
    return collect_sorted_rows(
        plays_df, "listener_id", "song_id", "play_date", *columns
    )


def test_reloading_unchanged_source_commits_nothing(load):
    assert load(FIRST).version == load(SECOND).version


def test_reloading_unchanged_source_scans_plays_once(spark, load):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    source = make_inputs(spark, **SOURCE)
    source["play_history"] = source["play_history"].mapInArrow(
        count_rows, source["play_history"].schema
    )
    load_warehouse(spark, source, load(FIRST).root, SECOND).loaded()
    assert rows_scanned.value == len(SOURCE["play_history"])


def test_rename_cascades_and_updates_timestamps_only_on_changed_rows(load):
    load(FIRST, "dim_song")
    songs = [(5, "Newer, with a lower id", 2, 1), *SOURCE["song"][:2]]
    assert collect_sorted_rows(
        load(SECOND, "dim_song", artist=[(1, "Ada B")], song=songs)["dim_song"]
    ) == [
        (0, 0, "Unknown", 0, "Unknown", 0, "Unknown", HISTORY_START),
        (1, 10, "Intro", 1, "Ada B", 1, "Folk", SECOND),
        (2, 20, "Unknown", 0, "Unknown", 0, "Unknown", FIRST),
        (3, 30, "Outro", 2, "Cy", None, None, FIRST),
        (4, 5, "Newer, with a lower id", 2, "Cy", 1, "Folk", SECOND),
    ]


def test_plays_on_change_date_use_previous_version_without_duplicates(load):
    future_play = (5, 10, day("2030-01-01"))
    same_day_play = (5, 10, day("2025-06-10"))
    next_day_play = (5, 10, day("2025-06-11"))
    load(FIRST, "fact_play_history", play_history=[future_play])
    overrides = {
        "listener": [(5, "Bo", None, MAY)],
        "play_history": [future_play, same_day_play, next_day_play],
    }
    warehouse = load(SECOND, "fact_play_history", **overrides)
    assert collect_sorted_rows(
        warehouse["dim_listener"],
        "listener_key",
        "email",
        "from_dt",
        "to_dt",
        "updated_dt",
    )[1:] == [
        (1, "bo@x.example", HISTORY_START, at("2025-06-10 10:00"), FIRST),
        (2, "Unknown", at("2025-06-10 10:01"), HISTORY_END, SECOND),
    ]
    assert plays(warehouse, "version_no") == [
        (*same_day_play, 1),
        (*next_day_play, 2),
        (*future_play, 1),
    ]


def test_two_changes_within_a_minute_create_empty_validity_interval(load):
    load(FIRST, "dim_listener")
    load(at("2025-06-10 10:00:05"), "dim_listener", listener=[(5, "B", None, MAY)])
    warehouse = load(
        at("2025-06-10 10:00:09"), "dim_listener", listener=[(5, "C", None, MAY)]
    )
    assert collect_sorted_rows(
        warehouse["dim_listener"].where("version_no = 2"),
        "listener_name",
        "from_dt",
        "to_dt",
    ) == [("B", at("2025-06-10 10:00"), at("2025-06-10 09:59"))]


def test_backdated_load_does_not_create_overlapping_versions(load):
    load(FIRST, "dim_listener")
    load(THIRD, "dim_listener", listener=[(5, "B", None, MAY)])
    play_between_loads = (5, 10, day("2025-06-15"))
    warehouse = load(
        SECOND,
        "fact_play_history",
        listener=[(5, "C", None, MAY)],
        play_history=[play_between_loads],
    )
    assert plays(warehouse, "version_no") == [(*play_between_loads, 1)]


@pytest.mark.parametrize(
    "listeners",
    [[], [(5, "Bo", "bo@x.example", day("2024-01-01"))]],
    ids=["deleted", "redated"],
)
def test_only_name_or_email_change_creates_new_version(load, listeners):
    assert (
        load(FIRST, "dim_listener").version
        == load(SECOND, "dim_listener", listener=listeners).version
    )


def test_playlist_entries_mirror_source_but_plays_are_never_deleted(load):
    load(FIRST)
    after_insert = load(
        SECOND, "fact_playlist_song", playlist_song=[(7, 10), (7, 20), (7, 30)]
    )
    assert collect_sorted_rows(after_insert["fact_playlist_song"]) == [
        (1, 1, FIRST),
        (1, 2, FIRST),
        (1, 3, SECOND),
    ]
    after_delete = load(THIRD, playlist_song=[(7, 20), (7, 30)], play_history=[])
    assert collect_sorted_rows(after_delete["fact_playlist_song"]) == [
        (1, 2, FIRST),
        (1, 3, SECOND),
    ]
    assert plays(after_delete) == SOURCE["play_history"]


def test_reprocesses_only_plays_with_changed_ledger_cells_or_late_arriving_dimensions(
    spark, load
):
    unchanged_date, changed_date, late_listener_date, late_song_date, orphan_date = (
        day(f"2024-01-0{n}") for n in range(1, 6)
    )
    base_plays = [
        (5, 10, unchanged_date),
        (6, 10, late_listener_date),
        (5, 40, late_song_date),
        (8, 10, orphan_date),
        (9, 10, changed_date),
    ]
    load(FIRST, "fact_play_history", play_history=[*base_plays, (5, 10, changed_date)])
    overrides = {
        "listener": [(5, "Renamed", None, MAY), (6, "Di", None, MAY)],
        "song": [(40, "Late", 1, 1)],
        "play_history": [*base_plays, (5, 20, changed_date)],
    }
    dims_snapshot = load(SECOND, "dim_listener", "dim_song", **overrides)
    source_plays_df = make_inputs(spark, **overrides)["play_history"]
    assert collect_sorted_rows(
        ledger.PlayChanges.find(dims_snapshot, source_plays_df).due
    ) == [(5, 20, changed_date)]
    assert collect_sorted_rows(ledger.get_released_plays(dims_snapshot)) == [
        (5, 40, late_song_date),
        (6, 10, late_listener_date),
    ]
    warehouse = load(SECOND, "fact_play_history", **overrides)
    assert plays(warehouse) == sorted(
        [*base_plays[:3], (5, 10, changed_date), (5, 20, changed_date)]
    )


def test_detects_replaced_play_when_every_row_is_duplicated(spark, tmp_path):
    for song_id in (10, 20):
        duplicated_source = make_inputs(
            spark, **SOURCE | {"play_history": [(5, song_id, MAY)] * 2}
        )
        status = load_warehouse(
            spark,
            duplicated_source,
            tmp_path,
            tables=["fact_play_history"],
            keys=KeyPolicy.MERGE_COPIES,
        )
    assert plays(status.loaded()) == [(5, 10, MAY), (5, 20, MAY)]
    assert load_warehouse(spark, duplicated_source, tmp_path).outcome == "refused"


@pytest.mark.parametrize(
    "added",
    [[(5, 10, MAY)], [(5, 10, None)], [(5, 10, day("1970-01-01"))] * 2],
    ids=["copy", "no date", "unloadable copies"],
)
def test_rejected_source_leaves_warehouse_unchanged(spark, load, added):
    before = load(FIRST)
    invalid_source = make_inputs(
        spark,
        **SOURCE | {"genre": [(1, "Renamed")], "play_history": [(5, 10, MAY), *added]},
    )
    status = load_warehouse(spark, invalid_source, before.root, SECOND)
    assert (status.outcome, status.warehouse.version) == ("refused", before.version)
    with pytest.raises(LoadFailed, match="play_history"):
        status.loaded()


def test_history_replay_is_rejected_when_plays_are_already_loaded(spark, load):
    root = load(FIRST, "fact_play_history").root
    assert (
        load_warehouse(
            spark, make_inputs(spark, **SOURCE), root, SECOND, replay_history=True
        ).outcome
        == "refused"
    )


def test_rerun_after_stop_or_crash_matches_uninterrupted_load(
    spark, tmp_path, monkeypatch
):
    initial_source = make_inputs(spark, **make_edge_case_tables(seed=3))
    updated_source = build_current_source(initial_source)
    for root in ("unbroken", "broken"):
        load_warehouse(spark, initial_source, tmp_path / root, FIRST).loaded()
    expected = load_warehouse(
        spark, updated_source, tmp_path / "unbroken", SECOND
    ).loaded()

    status = load_warehouse(
        spark, updated_source, tmp_path / "broken", SECOND, should_stop=lambda: True
    )
    assert (status.outcome, status.succeeded) == ("stopped", False)
    assert (
        collect_sorted_rows(check_warehouse(status.warehouse).where("bad_rows > 0"))
        == []
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(facts, "play_facts", lambda *_: 1 / 0)
        load_warehouse(spark, updated_source, tmp_path / "broken", SECOND)
    assert collect_snapshot(
        load_warehouse(spark, updated_source, tmp_path / "broken", SECOND).loaded()
    ) == collect_snapshot(expected)


def test_check_warehouse_detects_injected_violations(load):
    warehouse = dict(load(FIRST))
    warehouse["dim_song"] = warehouse["dim_song"].where("source_song_id != 20")
    warehouse["dim_listener"] = warehouse["dim_listener"].replace(
        {True: False}, subset=["is_current"]
    )
    warehouse["fact_play_history"] = warehouse["fact_play_history"].union(
        warehouse["fact_play_history"]
    )
    warehouse["dim_date"] = warehouse["dim_date"].where("year != 2025")
    assert collect_sorted_rows(
        check_warehouse(warehouse).where("bad_rows > 0"),
        "table_name",
        "rule",
        "bad_rows",
    ) == [
        ("dim_listener", "succession", 2),
        ("fact_play_history", "foreign_key", 2),
        ("fact_play_history", "primary_key", 2),
        ("fact_play_history", "unique", 2),
        ("fact_playlist_song", "foreign_key", 1),
    ]
