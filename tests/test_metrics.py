"""Tests for metric edge cases, especially where source and warehouse results differ. Names and emails are synthetic."""

import random
from datetime import timedelta

import pytest

from playmart.metrics.base import SHARED_METRICS
from playmart.metrics.report import (
    compare_reports,
    write_source_report,
    write_warehouse_report,
)
from playmart.metrics.source import SourceMetrics
from playmart.metrics.warehouse import WarehouseMetrics
from playmart.warehouse.load import load_warehouse
from tests.awkward_inputs import make_edge_case_tables
from tests.support import (
    collect_snapshot,
    day,
    collect_rows,
    make_inputs,
    collect_sorted_rows,
)

AS_OF = day("2025-06-15")
LISTENERS = [
    (1, "Zed", "z@x.example", AS_OF),
    (2, "Amy", "a@x.example", AS_OF),
    (3, None, None, AS_OF),
]


@pytest.fixture
def both_forms(spark, tmp_path):
    def build_metrics(**rows_by_table):
        tables = make_inputs(spark, **{"listener": LISTENERS, **rows_by_table})
        return SourceMetrics(tables, AS_OF), WarehouseMetrics(
            load_warehouse(spark, tables, tmp_path).loaded(), AS_OF
        )

    return build_metrics


def daily(listener_id, song_id, month, num_days):
    return [
        (listener_id, song_id, day(f"{month}-{n + 1:02d}")) for n in range(num_days)
    ]


def test_monthly_average_excludes_months_without_plays(spark):
    tables = make_inputs(
        spark, play_history=daily(1, 1, "2025-01", 3) + daily(1, 1, "2025-03", 1)
    )
    assert collect_rows(SourceMetrics(tables).avg_monthly_plays()) == [(2.0,)]


def test_trailing_month_clamps_start_to_month_end_and_has_no_upper_bound(spark):
    plays = [
        (1, 1, day(date_str)) for date_str in ("2025-02-27", "2025-02-28", "2025-04-10")
    ]
    tables = make_inputs(
        spark, artist=[(1, "Ada")], song=[(1, "Intro", 1, None)], play_history=plays
    )
    assert collect_rows(
        SourceMetrics(tables, day("2025-03-31")).top_songs_last_month()
    ) == [("Intro", "Ada", 2)]


def test_unnamed_songs_are_grouped_and_only_warehouse_ranks_songs_without_artist(
    both_forms,
):
    source, warehouse = both_forms(
        artist=[(1, "Ada")],
        song=[(1, None, 1, None), (2, None, 1, None), (3, "Stray", None, None)],
        play_history=daily(1, 1, "2025-01", 2)
        + daily(1, 2, "2025-01", 3)
        + daily(1, 3, "2025-01", 9),
    )
    assert collect_rows(source.top_songs()) == [("Ada", None, 5)]
    assert collect_rows(warehouse.top_songs()) == [
        ("Unknown", "Stray", 9),
        ("Ada", "Unknown", 5),
    ]
    assert collect_rows(source.top_song_timeline(k=2)) == [(None, "Ada", "2025-01", 3)]
    assert collect_rows(source.top_fans(artists=1)) == []
    assert collect_rows(warehouse.top_fans(artists=1)) == [(1, "Zed", 9)]


def test_top_fans_breaks_ties_by_name_in_source_and_by_id_in_warehouse(both_forms):
    plays = [(listener_id, 1, AS_OF) for listener_id in (1, 2, 3)]
    source, warehouse = both_forms(
        artist=[(1, "Ada")], song=[(1, "Intro", 1, None)], play_history=plays
    )
    assert collect_rows(source.top_fans(), "listener_name") == [
        (None,),
        ("Amy",),
        ("Zed",),
    ]
    assert collect_rows(warehouse.top_fans(), "listener_name") == [
        ("Zed",),
        ("Amy",),
        ("Unknown",),
    ]


@pytest.mark.parametrize("recent_play_without_genre", [False, True])
def test_lapsed_genres_at_period_boundaries(both_forms, recent_play_without_genre):
    last_played = dict(
        enumerate(["2024-11-14", "2024-11-15", "2025-05-14", "2025-05-15"], start=1)
    )
    plays = [(1, song_id, day(date_str)) for song_id, date_str in last_played.items()]
    source, warehouse = both_forms(
        genre=list(last_played.items()),
        song=[(9, "Stray", None, None), *((n, "Song", None, n) for n in last_played)],
        play_history=plays + [(1, 9, AS_OF)] * recent_play_without_genre,
    )
    lapsed = [("2024-11-15",), ("2025-05-14",)]
    assert collect_rows(source.lapsed_genres()) == (
        [] if recent_play_without_genre else lapsed
    )
    assert collect_rows(warehouse.lapsed_genres()) == lapsed


def test_listener_growth_requires_play_last_month_and_can_be_negative(both_forms):
    april_plays = daily(2, 1, "2025-04", 5) + daily(3, 1, "2025-04", 3)
    plays = april_plays + daily(1, 1, "2025-05", 2) + daily(2, 1, "2025-05", 1)
    for metrics in both_forms(
        song=[(1, "Intro", None, None)], play_history=plays + daily(3, 1, "2025-06", 1)
    ):
        assert collect_rows(metrics.listener_growth()) == [
            (1, "Zed", 0, 2, 2),
            (2, "Amy", 5, 1, -4),
        ]


def test_unplayed_song_has_null_ratio_in_source_and_is_omitted_in_warehouse(both_forms):
    source, warehouse = both_forms(
        artist=[(1, "Ada")],
        song=[(1, "Ignored", 1, None), (2, "Played", 1, None)],
        playlist=[(1, "Mix", 1), (2, "Other", 1)],
        playlist_song=[(1, 1), (1, 2), (2, 2)],
        play_history=daily(1, 2, "2025-01", 3),
    )
    played_row = ("Ada", "Played", 2, 3, 1.5)
    unplayed_row = ("Ada", "Ignored", 1, None, None)
    assert collect_rows(source.play_to_playlist_ratio()) == [played_row, unplayed_row]
    assert collect_rows(warehouse.play_to_playlist_ratio()) == [played_row]


def test_literal_unknown_name_counts_as_missing_only_in_warehouse(both_forms):
    source, warehouse = both_forms(
        listener=[
            (1, "Unknown", "u@x.example", AS_OF),
            (2, None, "n@x.example", AS_OF),
        ],
        playlist=[(1, "Mix", 1), (2, "Mix", 2)],
    )
    assert collect_rows(source.incomplete_listeners(), "listener_id") == [(2,)]
    assert collect_rows(source.incomplete_playlists(), "playlist_id") == [(2,)]
    assert collect_rows(warehouse.incomplete_listeners(), "listener_id") == [(1,), (2,)]
    assert collect_rows(warehouse.incomplete_playlists(), "playlist_id") == [(1,), (2,)]


def test_report_matches_individually_computed_metrics(spark, tmp_path):
    tables = make_inputs(spark, **make_edge_case_tables(seed=4))
    star = load_warehouse(
        spark, tables, tmp_path / "warehouse", replay_history=True
    ).loaded()
    metrics_by_writer = {
        write_source_report: SourceMetrics(tables, AS_OF),
        write_warehouse_report: WarehouseMetrics(star, AS_OF),
    }
    for write_report, metrics in metrics_by_writer.items():
        report = write_report(spark, metrics.tables, tmp_path / "report", AS_OF)
        assert collect_snapshot(report) == {
            name: collect_sorted_rows(metrics.compute(name)) for name in metrics.NAMES
        }


def test_source_and_warehouse_metrics_match_on_clean_data(spark, tmp_path):
    rng, ids = random.Random(6), range(1, 10)
    tables = make_inputs(
        spark,
        genre=[(n, f"Genre {n}") for n in ids],
        artist=[(n, f"Artist {n}") for n in ids],
        song=[(n, f"Song {n}", rng.choice(ids), rng.choice(ids)) for n in ids],
        listener=[
            (n, f"Listener {n}", f"{n}@x.example", day(f"2024-0{n}-01")) for n in ids
        ],
        playlist=[(n, f"Playlist {n}", n) for n in ids],
        playlist_song={(rng.choice(ids), rng.choice(ids)) for _ in range(30)},
        play_history={
            (rng.choice(ids), rng.choice(ids), AS_OF - timedelta(days=n))
            for n in range(400)
        },
    )
    star = load_warehouse(spark, tables, tmp_path / "warehouse").loaded()
    comparison_df = compare_reports(
        write_source_report(spark, tables, tmp_path / "a", AS_OF),
        write_warehouse_report(spark, star, tmp_path / "b", AS_OF),
    )
    assert collect_sorted_rows(comparison_df.drop("matched")) == sorted(
        (name, 0, 0) for name in SHARED_METRICS
    )


def test_unknown_metric_error_includes_metric_name():
    with pytest.raises(ValueError, match="most_changed_listeners"):
        SourceMetrics({}).compute("most_changed_listeners")
