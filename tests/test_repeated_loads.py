"""Compare repeated loads of changing sources with a row-by-row reference model. All names are synthetic."""

import random
from datetime import datetime, time, timedelta

from playmart.operators.scd import HISTORY_START
from playmart.quality.rules import check_warehouse
from playmart.warehouse.load import load_warehouse
from playmart.warehouse.lookups import (
    get_entries_with_source_ids,
    get_plays_with_source_ids,
)
from tests.support import at, day, make_inputs, collect_sorted_rows

IDS = range(1, 9)
DAYS = [day("2025-01-01") + timedelta(days=offset) for offset in range(60)]


def test_facts_match_reference_model_after_five_loads(spark, tmp_path):
    rng = random.Random(9)
    versions, songs, playlists, entries, facts = {}, set(), set(), {}, {}
    history = {(rng.choice(IDS), rng.choice(IDS), play_date) for play_date in DAYS}

    for run_at in (
        at("2025-01-05 10:00") + timedelta(days=10 * run) for run in range(5)
    ):
        names = {listener: rng.choice(["Ada", "Bo"]) for listener in rng.sample(IDS, 4)}
        source_songs, source_playlists = rng.sample(IDS, 3), rng.sample(IDS, 3)
        pairs = {(rng.choice(IDS), rng.choice(IDS)) for _ in range(50)}
        history ^= {
            (rng.choice(IDS), rng.choice(IDS), rng.choice(DAYS)) for _ in range(6)
        }
        history -= set(rng.sample(sorted(history), 3))
        source = make_inputs(
            spark,
            listener=[
                (listener, name, None, DAYS[0]) for listener, name in names.items()
            ],
            song=[(song, None, None, None) for song in source_songs],
            playlist=[(playlist, None, None) for playlist in source_playlists],
            playlist_song=pairs,
            play_history=history,
        )
        star = load_warehouse(spark, source, tmp_path, run_at).loaded()

        for listener, name in names.items():
            if versions.setdefault(listener, [(HISTORY_START, name)])[-1][1] != name:
                versions[listener].append((run_at, name))
        songs.update(source_songs)
        playlists.update(source_playlists)
        entries = {
            pair: entries.get(pair, run_at)
            for pair in pairs
            if pair[0] in playlists and pair[1] in songs
        }
        for listener, song, play_date in history:
            if listener in versions and song in songs:
                midnight = datetime.combine(play_date, time())
                effective_version = max(
                    version for version in versions[listener] if version[0] <= midnight
                )
                facts.setdefault(
                    (listener, song, play_date), (*effective_version, run_at)
                )

    loaded_df = get_plays_with_source_ids(
        star, star["fact_play_history"], "from_dt", "listener_name"
    )
    assert collect_sorted_rows(
        loaded_df,
        "listener_id",
        "song_id",
        "play_date",
        "from_dt",
        "listener_name",
        "updated_dt",
    ) == sorted(play + details for play, details in facts.items())
    assert collect_sorted_rows(
        get_entries_with_source_ids(star), "playlist_id", "song_id", "updated_dt"
    ) == sorted((*pair, updated_at) for pair, updated_at in entries.items())
    assert collect_sorted_rows(check_warehouse(star).where("bad_rows > 0")) == []
