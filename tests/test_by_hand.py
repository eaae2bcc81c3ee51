"""Test edge cases of individual plans against hand-computed results. All names and emails are fictional."""

import pytest

from playmart.plans import insights, metrics, source, warehouse
from playmart.plans.dates import EIGHT_DAY_RUNS
from tests.support import at, day, collect_sorted_rows, write_inputs
from tests.test_ingest import make_import_row

JANUARY = day("2025-01-10")


@pytest.fixture
def run(spark, tmp_path):
    return lambda plan, **tables: plan(spark, write_inputs(tmp_path, **tables))


def listeners(*signup_dates):
    return [
        (listener_id, "Bo", "bo@x.example", day(signup_date))
        for listener_id, signup_date in enumerate(signup_dates, start=1)
    ]


def plays(listener_id, song_id, *play_dates):
    return [(listener_id, song_id, day(play_date)) for play_date in play_dates]


def test_first_plays_ignore_out_of_range_dates_and_deduplicate_days(run):
    history = plays(
        1, 1, "1970-01-01", "2024-02-28", "2024-03-01", "2025-06-16"
    ) + plays(1, 2, "2024-02-28")
    result = run(
        insights.listener_first_plays,
        listener=listeners("2024-02-28", "2024-01-01"),
        play_history=history,
    )
    assert collect_sorted_rows(result) == [
        (1, day("2024-02-28"), day("2024-03-01"), 0, 2, 2),
        (2, None, None, None, None, 0),
    ]


def test_retention_crosses_year_boundary_and_includes_inactive_months(run):
    history = plays(
        1, 1, "2024-11-30", "2025-01-01", "2025-01-31", "2025-06-30", "2025-07-01"
    )
    result = run(
        insights.signup_cohort_retention,
        listener=listeners("2024-12-31", "2024-12-01"),
        play_history=history,
    )
    activity_by_month = {1: (1, 2, 0.5), 6: (1, 1, 0.5)}
    assert collect_sorted_rows(result) == [
        ("2024-12", month, 2, *activity_by_month.get(month, (0, 0, 0.0)))
        for month in range(7)
    ]


def test_edit_rounded_to_midnight_is_included_in_midnight_snapshot(run):
    edits = [
        (1, at("2025-02-01 00:00:29"), False, 1, None, "bo@x.example", JANUARY),
        (2, at("2025-02-01 00:00:30"), False, 2, "Bo", None, JANUARY),
    ]
    plan = insights.listener_completeness_timeline
    result = run(
        plan, listener=listeners("2025-01-10", "2025-01-10"), listener_edits=edits
    )
    assert collect_sorted_rows(result)[11:14] == [
        (day("2025-01-01"), 0, 0, 0, 0),
        (day("2025-02-01"), 2, 1, 0, 1),
        (day("2025-03-01"), 2, 1, 1, 2),
    ]


def test_rollup_counts_distinct_listeners_per_subtotal_and_skips_invalid_plays(run):
    history = plays(1, 1, "2024-12-31", "2025-01-01", "1999-12-31")
    history += plays(1, 2, "2025-01-01") + plays(9, 1, "2025-01-01")
    songs = [(1, None, 7, 3), (2, None, None, 3)]
    result = run(
        insights.monthly_play_rollup,
        listener=listeners("2024-01-01"),
        song=songs,
        play_history=history,
    )
    assert collect_sorted_rows(result) == [
        ("artist", "2024-12", 3, 7, 1, 1, 1),
        ("artist", "2025-01", 3, 0, 1, 1, 1),
        ("artist", "2025-01", 3, 7, 1, 1, 1),
        ("genre", "2024-12", 3, None, 1, 1, 1),
        ("genre", "2025-01", 3, None, 2, 1, 2),
        ("month", "2024-12", None, None, 1, 1, 1),
        ("month", "2025-01", None, None, 2, 1, 2),
        ("total", None, None, None, 3, 1, 2),
    ]


def test_previous_rank_uses_prior_calendar_month_including_ranks_outside_top_five(run):
    history = [(1, song_id, day("2024-12-31")) for song_id in range(1, 8)] + plays(
        1, 7, "2025-01-01", "2025-03-01"
    )
    result = run(
        insights.monthly_genre_charts,
        song=[(n, None, None, 1) for n in range(1, 8)],
        play_history=history,
    )
    assert collect_sorted_rows(
        result, "month", "place", "song_id", "previous_place"
    ) == [
        *(("2024-12", rank, rank, None) for rank in range(1, 6)),
        ("2025-01", 1, 7, 7),
        ("2025-03", 1, 7, None),
    ]


def test_heavy_hitter_threshold_is_inclusive(run):
    monthly_totals = {day("2025-01-01"): 1000, day("2025-02-01"): 1001}
    history = [
        (listener_id, int(listener_id > 0), play_date)
        for play_date, total in monthly_totals.items()
        for listener_id in range(total)
    ]
    expected = [
        ("2025-01", 0, 1, 1000),
        ("2025-01", 1, 999, 1000),
        ("2025-02", 1, 1000, 1001),
    ]
    assert (
        collect_sorted_rows(run(insights.approx_heavy_songs, play_history=history))
        == expected
    )


def test_follow_through_counts_only_owner_plays_and_is_null_for_empty_playlist(run):
    result = run(
        insights.playlist_follow_through,
        playlist=[(1, None, 1), (2, None, 1), (3, None, None)],
        playlist_song=[(1, 1), (1, 2), (3, 1)],
        play_history=plays(1, 1, "2025-01-01", "2025-01-02")
        + plays(2, 2, "2025-01-01"),
    )
    assert collect_sorted_rows(result) == [(1, 1, 2, 1, 2, 0.5), (2, 1, 0, 0, 0, None)]


def test_dim_date_includes_leap_day_and_ignores_out_of_range_dates(run):
    history = plays(1, 1, "1970-01-01", "2024-02-28", "2024-03-01", "2080-01-01")
    date_rows = collect_sorted_rows(
        run(warehouse.build_dim_date, play_history=history), "date_key", "year", "month"
    )
    assert date_rows == [(20240228, 2024, 2), (20240229, 2024, 2), (20240301, 2024, 3)]


def test_not_null_check_reports_only_required_columns_of_known_tables(run):
    rows = [
        make_import_row(1, "genre"),
        make_import_row(2, "song", song_id=1),
        make_import_row(3, "listener", listener_id=1),
        make_import_row(4, "Genre"),
    ]
    expected_violations = [
        (1, "genre", "entity_name"),
        (1, "genre", "genre_id"),
        (3, "listener", "entity_date"),
    ]
    assert (
        collect_sorted_rows(run(source.check_not_null, import_rows=rows))
        == expected_violations
    )


def test_near_duplicate_names_differ_only_in_case_or_trailing_spaces(run):
    rows = [
        make_import_row(row_id, "artist", entity_name=name)
        for row_id, name in enumerate(["ADA ", " Ada", "Ada\t", "Cy"])
    ]
    result = run(
        source.check_lookalike_names, artist=[(1, "Ada"), (2, "Cy")], import_rows=rows
    )
    assert [row[:2] for row in collect_sorted_rows(result)] == [("artist", "ada")]


def test_unvalidated_edits_violate_foreign_key_and_unique_constraints(run):
    edits = [
        (n, at("2025-06-20"), n == 1, "artist", None, n, None, None, None, "Cy")
        for n in (1, 3)
    ]
    songs = [(1, "Intro", 1, None), (2, "Outro", 1, None)]
    result = run(
        source.check_edited_source,
        artist=[(1, "Ada"), (2, "Cy")],
        song=songs,
        catalog_edits=edits,
    )
    expected_violations = [
        ("artist", "unique", "artist_name", 2),
        ("song", "foreign_key", "artist_id", 2),
    ]
    assert collect_sorted_rows(result.where("bad_rows > 0")) == expected_violations


def test_new_listener_plays_use_signup_date_of_matching_scd2_version(run):
    result = run(
        metrics.dw_new_listener_plays,
        listener=listeners("2024-06-14"),
        listener_edits=[
            (
                1,
                at("2025-03-01 12:00"),
                False,
                1,
                "Cy",
                "bo@x.example",
                day("2024-06-15"),
            )
        ],
        song=[(1, None, None, None)],
        play_history=plays(1, 1, "2025-02-28", "2025-03-01", "2025-03-02"),
    )
    assert collect_sorted_rows(result) == [(1,)]


def test_play_with_missing_song_is_deferred_then_counted_as_late(run):
    first_ts = at("2025-06-16 23:59:59")
    second_ts = at("2025-06-18")
    feed = [
        (1, 1, 1, first_ts, first_ts),
        (2, 1, 2, first_ts, first_ts),
        (3, 9, 1, first_ts, first_ts),
        (1, 1, 1, first_ts, second_ts),
    ]
    result = run(
        warehouse.daily_load_catch_up,
        listener=listeners("2025-01-10"),
        song=[(1, None, None, None)],
        catalog_edits=[
            (1, at("2025-06-17"), False, "song", None, None, 2, None, None, None)
        ],
        play_history=plays(1, 1, "2025-06-18"),
        play_feed=[*feed, (4, 1, 1, second_ts, second_ts)],
    )
    assert collect_sorted_rows(result) == [
        (first_ts.date(), 1, 0, 2),
        (second_ts.date(), 1, 1, 1),
    ]


def test_case_insensitive_load_creates_scd2_version_only_for_leading_space(run):
    edits = [
        (n, at("2025-06-20"), False, n, name, "BO@x.example", JANUARY)
        for n, name in ((1, "BO  "), (2, " Bo"))
    ]
    plan = warehouse.load_dim_listener_ignoring_case
    result = run(
        plan, listener=listeners("2025-01-10", "2025-01-10"), listener_edits=edits
    )
    assert collect_sorted_rows(result, "source_listener_id", "listener_name") == [
        (0, "Unknown"),
        (1, "Bo"),
        (2, " Bo"),
        (2, "Bo"),
    ]


def test_listener_returning_after_erasure_gets_new_surrogate_key(run):
    edited_at = at("2025-06-20 12:00")
    result = run(
        warehouse.etl_load_after_erasure,
        listener=listeners("2025-01-01", "2025-01-02", "2025-01-03"),
        playlist=[(7, "Kept", 1), (8, "Erased", 3)],
        play_history=plays(1, 99, "1970-01-01"),
        listener_edits=[
            (n, edited_at, False, n, name, "bo@x.example", JANUARY)
            for n, name in ((1, "Cy"), (3, "Bo"))
        ],
        catalog_edits=[
            (1, edited_at, False, "playlist", None, None, None, 1, 2, "New")
        ],
    )
    assert collect_sorted_rows(result) == [
        ("dim_listener", 1, 1, 1, False),
        ("dim_listener", 1, 2, 4, False),
        ("dim_listener", 2, 1, 2, True),
        ("dim_listener", 3, 1, 3, True),
        ("dim_listener", 3, 2, 5, False),
        ("dim_playlist", 2, 2, 3, False),
        ("dim_playlist", 7, 1, 1, False),
        ("dim_playlist", 8, 1, 2, True),
    ]


def test_feed_plays_are_deferred_until_listener_exists_and_deduplicated(run):
    noon = at("2025-06-20 12:00")
    result = run(
        warehouse.etl_load_added_files,
        listener=listeners("2025-01-01"),
        song=[(1, "Intro", None, None)],
        play_history=plays(1, 1, "1970-01-01", "2025-06-20")
        + plays(1, 99, "2025-06-01"),
        play_feed=[
            (1, 1, 1, noon, noon),
            (2, 2, 1, noon, noon),
            (3, 1, 1, at("2024-01-01"), noon),
        ],
        listener_edits=[(1, noon, False, 2, "Di", None, JANUARY)],
    )
    assert collect_sorted_rows(result) == [
        (1, 3, 1, 1),
        (2, 0, 0, 1),
        (3, 2, 1, 2),
        (4, 0, 1, 1),
    ]


def test_periodic_load_updates_timestamps_only_for_detected_changes(run):
    early_edit_ts = at("2025-06-20 12:00")
    late_edit_ts = at("2025-06-25 12:00")
    first_run, second_run, third_run = EIGHT_DAY_RUNS
    tables = {
        "artist": [(1, "Ada")],
        "song": [(1, "Intro", 1, None), (2, "Outro", None, None)],
        "playlist": [(7, "Mix", None)],
        "playlist_song": [(7, 1), (7, 2)],
        "catalog_edits": [
            (1, early_edit_ts, False, "artist", None, 1, None, None, None, "Ada B")
        ],
        "entry_edits": [
            (1, early_edit_ts, True, 7, 1),
            (2, late_edit_ts, False, 7, 1),
            (3, late_edit_ts, True, 7, 2),
            (4, late_edit_ts, False, 7, 2),
        ],
    }
    songs_df = run(warehouse.load_dim_song_periodically, **tables).where("song_key > 0")
    assert collect_sorted_rows(songs_df, "song_key", "artist_name", "updated_dt") == [
        (1, "Ada B", second_run),
        (2, "Unknown", first_run),
    ]
    assert collect_sorted_rows(
        run(warehouse.load_fact_playlist_song_periodically, **tables)
    ) == [(7, 1, third_run), (7, 2, first_run)]
