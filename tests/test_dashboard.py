"""Test the dashboard's materialized aggregates. All names are fictional."""

import pytest

from playmart.errors import InputRefused
from playmart.metrics.dashboard import refresh_dashboard
from playmart.plans.warehouse import refresh_dashboard_counts
from tests.support import at, day, collect_sorted_rows, write_inputs

APRIL, MAY, JUNE, JULY = (day(f"2025-0{month}-20") for month in (4, 5, 6, 7))
NOON = at("2025-06-20 12:00")
SOURCE = {
    "genre": [(1, "Folk"), (10, "Soul")],
    "song": [(1, "Intro", None, 1), (2, "Outro", None, 10)],
    "listener": [(5, "Bo", None, APRIL), (6, "Di", None, APRIL)],
    "play_history": [(5, 1, APRIL), (5, 2, MAY), (5, 2, JUNE), (5, 1, JULY)],
}


def test_reclassified_song_restates_prior_months_and_is_purged_under_new_genre(
    spark, tmp_path
):
    genre_change = (1, NOON, False, "song", 10, None, 1, None, None, "Intro")
    extracts_dir = write_inputs(
        tmp_path,
        **SOURCE,
        catalog_edits=[genre_change],
        play_feed=[(1, 6, 1, at("2025-05-01"), NOON)],
    )
    assert collect_sorted_rows(refresh_dashboard_counts(spark, extracts_dir)) == [
        (1, "2025-04", "Folk", 1, 1, True),
        (1, "2025-05", "Soul", 1, 1, True),
        (1, "2025-06", "Soul", 1, 1, True),
        (1, "2025-07", "Folk", 1, 1, True),
        (2, "2025-04", "Soul", 1, 1, False),
        (2, "2025-05", "Soul", 2, 2, True),
        (2, "2025-06", "Soul", 1, 1, False),
        (2, "2025-07", "Soul", 1, 1, False),
        (3, "2025-04", "Soul", 1, 1, False),
        (3, "2025-05", "Soul", 2, 2, False),
    ]


def test_refresh_raises_on_missing_warehouse(spark, tmp_path):
    with pytest.raises(InputRefused, match="no loaded plays"):
        refresh_dashboard(spark, tmp_path / "nowhere", tmp_path / "dashboard")
