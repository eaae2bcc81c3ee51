"""Tests for the large-table load and reporting code paths, run on small datasets. Names are synthetic."""

import uuid

import pyarrow.parquet as pq
import pytest

from playmart.errors import KeyViolationError
from playmart.ingest.build import build_source
from playmart.metrics.dashboard import refresh_dashboard
from playmart.metrics.source import SourceMetrics
from playmart.metrics.warehouse import WarehouseMetrics
from playmart.operators import parcels, relational
from playmart.operators.skipping import prune_by_bitmap
from playmart.plans.dates import AS_OF, FIRST_RUN, SECOND_RUN
from playmart.sources.keys import KeyPolicy
from playmart.sources.model import (
    LISTENER_EDITS,
    PLAY_KEY_COLUMNS,
    PLAY_HISTORY,
    PLAYLIST,
    PLAYLIST_SONG,
)
from playmart.sources.rewrite import delete_keys
from playmart.sources.store import Transaction, TableStore
from playmart.warehouse import lookups
from playmart.warehouse.load import load_warehouse
from tests.support import at, day, make_df, make_inputs, collect_sorted_rows

DAYS = [
    day(f"2025-{month}-{day_of_month}")
    for month in ("04", "05", "08")
    for day_of_month in (10, 11, 12)
]
SONGS = (10, 20, 2**40)
PLAYS = [
    (listener_id, song_id, play_date)
    for listener_id in (1, 70)
    for song_id in SONGS
    for play_date in DAYS
]
ENTRIES = [(playlist_id, song_id) for playlist_id in range(60, 70) for song_id in SONGS]
TABLES = {
    "genre": [(1, "Folk")],
    "artist": [(1, "Ada")],
    "song": [(song_id, f"Song {song_id}", 1, 1) for song_id in SONGS],
    "listener": [(1, "Bo", None, DAYS[0]), (70, "Cy", None, DAYS[0])],
    "playlist": [(playlist_id, None, 1) for playlist_id in range(60, 71)],
    "playlist_song": ENTRIES,
    "play_history": PLAYS,
}


@pytest.fixture(scope="module", autouse=True)
def as_if_large():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(parcels, "ROWS_PER_LOT", 12)
        patch.setattr(lookups, "LARGE_DIMENSION", 0)
        yield


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory, as_if_large):
    return load_warehouse(
        spark,
        make_inputs(spark, **TABLES),
        tmp_path_factory.mktemp("warehouse"),
        FIRST_RUN,
    ).loaded()


@pytest.fixture
def shuffles_of(capsys, configure):
    """Disable automatic broadcast joins and return a function that lists the shuffles in a DataFrame's plan."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def get_shuffles(df):
        df.explain()
        return [
            line.partition(" Exchange ")[2]
            for line in capsys.readouterr().out.split("\n")
            if " Exchange " in line
        ]

    return get_shuffles


@pytest.fixture(scope="module")
def crowd(spark):
    """Build source tables for 640 listeners with identical plays. Two are renamed, one with null edit timestamps."""
    listener_ids = range(1, 641)
    name_changes = [
        (1, at("2025-05-11 08:00"), "Bob"),
        (2, None, "Cy"),
        (2, None, "Di"),
    ]
    return make_inputs(
        spark,
        song=TABLES["song"],
        listener=[(listener_id, "Bo", None, DAYS[0]) for listener_id in listener_ids],
        listener_edits=[
            (edit_id, edited_at, False, listener_id, name, None, DAYS[0])
            for edit_id, (listener_id, edited_at, name) in enumerate(name_changes)
        ],
        play_history=[
            (listener_id, 10, play_date)
            for listener_id in listener_ids
            for play_date in DAYS
        ],
    )


@pytest.fixture(scope="module")
def crowd_star(spark, crowd, tmp_path_factory, as_if_large):
    root = tmp_path_factory.mktemp("warehouse")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(parcels, "ROWS_PER_LOT", 1_000)
        return load_warehouse(
            spark, crowd, root, tables=["fact_play_history"], replay_history=True
        ).loaded()


@pytest.fixture
def rows_shuffled(spark, configure):
    """Disable automatic broadcast joins and yield a function that counts the rows shuffled so far in the test."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()

    def count_shuffled_rows():
        jvm_sc.listenerBus().waitUntilEmpty()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
        return sum(
            jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in tracked_stage_ids
        )

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield count_shuffled_rows
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture
def writes(monkeypatch):
    """Record whether each table's latest write was already partitioned and needed no extra shuffle."""
    prepartitioned_by_table = {}
    original_write = Transaction._write

    def record_write(txn, name, rows, arranged):
        prepartitioned_by_table[name] = arranged
        return original_write(txn, name, rows, arranged)

    monkeypatch.setattr(Transaction, "_write", record_write)
    return prepartitioned_by_table


def test_partition_buckets_preserve_duplicates_nulls_and_boundary_values(
    spark, shuffles_of
):
    edge_cases = [
        (None, None, None),
        (None, None, None),
        (-(2**63), 2**63 - 1, day("0001-01-01")),
        *[PLAYS[0]] * 30,
    ]
    plays_df = make_df(
        spark, "listener_id bigint, song_id bigint, play_date date", PLAYS + edge_cases
    )
    month = plays_df.play_date.substr(6, 2).cast("int")
    buckets = parcels.PartitionBuckets.of(plays_df.select(month))
    assert collect_sorted_rows(buckets.gather(plays_df, month)) == collect_sorted_rows(
        plays_df
    )
    counts_df = buckets.add_up(
        plays_df.selectExpr("*", "1L AS copies"), month, "copies"
    )
    assert len(shuffles_of(counts_df)) == 1
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        plays_df.groupBy(*PLAY_KEY_COLUMNS).count()
    )


def test_load_deduplicates_while_partitioning_and_skips_existing_plays(
    spark, tmp_path, writes
):
    first_batch = TABLES | {
        "play_history": [*PLAYS[1:], *PLAYS[5:9], (1, None, DAYS[0])],
        "playlist_song": ENTRIES * 2,
    }
    load_warehouse(
        spark,
        make_inputs(spark, **first_batch),
        tmp_path,
        FIRST_RUN,
        keys=KeyPolicy.MERGE_COPIES,
    ).loaded()
    assert writes["fact_play_history"] and writes["fact_playlist_song"]

    second_batch = TABLES | {
        "listener": [(1, "Bob", None, DAYS[0])],
        "play_history": PLAYS * 2,
        "playlist_song": [*ENTRIES[1:], (70, 10)] * 2,
    }
    star = load_warehouse(
        spark,
        make_inputs(spark, **second_batch),
        tmp_path,
        SECOND_RUN,
        keys=KeyPolicy.MERGE_COPIES,
    ).loaded()
    assert (
        collect_sorted_rows(
            lookups.get_plays_with_source_ids(star, star["fact_play_history"]),
            *PLAY_KEY_COLUMNS,
        )
        == PLAYS
    )
    assert collect_sorted_rows(
        lookups.get_entries_with_source_ids(star), "playlist_id", "song_id"
    ) == [*ENTRIES[1:], (70, 10)]


def test_all_time_charts_reuse_per_song_totals(spark, star):
    metrics = WarehouseMetrics(star, AS_OF)
    metrics.share_scans()
    for chart_df, expected_counts in (
        (metrics.top_songs(), [(18,)] * 3),
        (metrics.top_genres(), [(54,)]),
    ):
        assert spark.read.parquet(
            *(path for path in chart_df.inputFiles() if "/stage-" in path)
        ).count() == len(SONGS)
        assert collect_sorted_rows(chart_df, "play_count") == expected_counts


def test_mapping_between_source_ids_and_surrogate_keys_avoids_shuffle(
    spark, star, shuffles_of
):
    entries_df = make_inputs(
        spark, playlist_song=[*ENTRIES, (59, 10), (60, 11), (None, 10)]
    )["playlist_song"]
    keyed_df = lookups.with_surrogate_key(
        star, lookups.with_surrogate_key(star, entries_df, "playlist"), "song"
    )
    plays_df = lookups.get_plays_with_source_ids(star, star["fact_play_history"])
    assert shuffles_of(keyed_df) == shuffles_of(plays_df) == []
    assert collect_sorted_rows(keyed_df) == [
        (playlist_id, song_id, playlist_id - 59, SONGS.index(song_id) + 1)
        for playlist_id, song_id in ENTRIES
    ]
    assert collect_sorted_rows(plays_df, *PLAY_KEY_COLUMNS) == PLAYS


def test_id_mapping_handles_full_bigint_range_and_falls_back_above_broadcast_limit(
    spark, star, monkeypatch
):
    id_pairs = [
        (-(2**63), 2**63 - 1),
        (-1, 255),
        (0, 256),
        (1, 256),
        (63, -1),
        (64, 0),
        (2**63 - 1, -(2**63)),
    ]
    mapping_df = make_df(spark, "a bigint, b bigint", id_pairs)
    input_df = make_df(
        spark, "a bigint", [(None,), (2,), *(pair[:1] for pair in id_pairs)]
    )
    assert (
        collect_sorted_rows(relational.map_ids_by_block(input_df, mapping_df, "a", "b"))
        == id_pairs
    )
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
    assert (
        collect_sorted_rows(
            lookups.get_plays_with_source_ids(star, star["fact_play_history"]),
            *PLAY_KEY_COLUMNS,
        )
        == PLAYS
    )


def test_keys_are_validated_by_partition_bucket(spark, monkeypatch):
    monkeypatch.delattr("playmart.sources.keys.bad_keys")
    source = make_inputs(
        spark,
        play_history=[*PLAYS, PLAYS[0], (70, 10, None)],
        playlist_song=[*ENTRIES, ENTRIES[0]],
    )
    with pytest.raises(
        KeyViolationError,
        match="2 in play_history, such as {1, 10, 2025-04-10}; 1 in playlist_song",
    ):
        KeyPolicy.REFUSE.check(source, [PLAY_HISTORY, PLAYLIST_SONG])


def test_play_surrogate_key_lookup_avoids_shuffle(spark, star, shuffles_of):
    unmatched_plays = [
        (2, 10, DAYS[0]),
        (1, 11, DAYS[0]),
        (1, 10, day("1999-12-31")),
        (0, 0, DAYS[0]),
    ]
    facts_df = lookups.play_facts(
        star,
        make_inputs(spark, play_history=PLAYS + unmatched_plays)["play_history"],
        FIRST_RUN,
    )
    assert shuffles_of(facts_df) == []
    assert (
        collect_sorted_rows(
            lookups.get_plays_with_source_ids(star, facts_df, "version_no"),
            *PLAY_KEY_COLUMNS,
        )
        == PLAYS
    )


@pytest.mark.parametrize("name", ["dim_listener", "fact_play_history"])
def test_stored_tables_use_zstd_compression(star, name):
    assert {path.split(".")[-2] for path in star[name].inputFiles()} == {"zstd"}


def test_play_facts_use_dictionary_encoding_only_for_date_columns(crowd_star):
    file_metadata = map(pq.read_metadata, crowd_star["fact_play_history"].inputFiles())
    columns = (
        column
        for metadata in file_metadata
        for column in metadata.row_group(0).to_dict()["columns"]
    )
    dictionary_encoded = {
        column["path_in_schema"]
        for column in columns
        if "PLAIN_DICTIONARY" in column["encodings"]
    }
    assert dictionary_encoded == {"play_date_key", "updated_dt"}


def test_plays_are_shuffled_only_for_listener_version_lookup(
    spark, tmp_path, shuffles_of, writes
):
    edit = {
        "edit_id": 1,
        "edited_at": at("2025-05-11 08:00"),
        "is_delete": False,
        "listener_id": 1,
    }
    edit |= {"listener_name": "Bob", "email": None, "created_date": DAYS[0]}
    source = make_inputs(
        spark,
        **TABLES,
        listener_edits=[[edit[name] for name in LISTENER_EDITS.columns]],
    )
    star = load_warehouse(
        spark, source, tmp_path, tables=["fact_play_history"], replay_history=True
    ).loaded()
    shuffles = shuffles_of(lookups.play_facts(star, source["play_history"], FIRST_RUN))
    assert {shuffle.partition("#")[0] for shuffle in shuffles} == {
        "hashpartitioning(listener_id"
    }
    assert writes["fact_play_history"]
    assert collect_sorted_rows(
        star["fact_play_history"].groupBy("listener_key").count()
    ) == [(1, 15), (2, 12), (3, 27)]
    assert collect_sorted_rows(WarehouseMetrics(star, AS_OF).avg_monthly_plays()) == [
        (9.0,)
    ]


def test_only_plays_of_multi_version_listeners_are_shuffled(
    crowd, crowd_star, rows_shuffled
):
    listener_keys = collect_sorted_rows(
        lookups.play_facts(crowd_star, crowd["play_history"], FIRST_RUN), "listener_key"
    )
    assert listener_keys == [(1,)] * 5 + [(2,)] * 4 + [
        (key,) for key in (3, *range(6, 644)) for _ in DAYS
    ]
    assert 0 < rows_shuffled() < 200


def test_monthly_average_shuffles_fewer_rows_than_listener_count(
    crowd_star, rows_shuffled
):
    assert collect_sorted_rows(
        WarehouseMetrics(crowd_star, AS_OF).avg_monthly_plays()
    ) == [(3.0,)]
    assert 0 < rows_shuffled() < 640


def test_find_missing_ids_avoids_shuffling_every_id(crowd, rows_shuffled):
    known_df = crowd["listener"].where("listener_id NOT IN (63, 64, 640)")
    assert collect_sorted_rows(
        relational.find_missing_ids(crowd["play_history"], known_df, "listener_id")
    ) == [(63,), (64,), (640,)]
    assert 0 < rows_shuffled() < 200


def test_find_missing_ids_handles_full_bigint_range(spark):
    ids = [
        (value,)
        for value in (
            -(2**63),
            -65,
            -64,
            -1,
            0,
            31,
            32,
            63,
            64,
            2**40,
            2**63 - 2,
            2**63 - 1,
        )
    ]
    input_df = make_df(spark, "id bigint", [*ids, (None,)] * 2)
    for known_ids, missing_ids in (
        (ids[::2], ids[1::2]),
        (ids[1::2], ids[::2]),
        ([], ids),
    ):
        assert (
            collect_sorted_rows(
                relational.find_missing_ids(
                    input_df,
                    make_df(spark, "id bigint", [*known_ids, (None,)] * 2),
                    "id",
                )
            )
            == missing_ids
        )


def test_monthly_average_distinguishes_boundary_listener_ids_and_counts_duplicates(
    spark,
):
    listener_ids = (None, -(2**63), -1, 0, 31, 32, 63, 64, 2**63 - 1)
    plays = [
        (listener_id, 10, play_date)
        for listener_id in listener_ids
        for play_date in (DAYS[0], DAYS[0], DAYS[1], None, None)
    ]
    assert collect_sorted_rows(
        SourceMetrics(make_inputs(spark, play_history=plays)).avg_monthly_plays()
    ) == [(2.5,)]
    assert collect_sorted_rows(
        SourceMetrics(make_inputs(spark)).avg_monthly_plays()
    ) == [(None,)]


def test_version_lookup_and_monthly_average_are_unchanged_above_broadcast_limit(
    spark, crowd, crowd_star, monkeypatch
):
    edge_cases = [
        (1, 10, DAYS[0]),
        (3, 10, DAYS[0]),
        (None, 10, DAYS[0]),
        (0, 10, DAYS[0]),
        (641, 10, DAYS[0]),
        (1, 10, None),
    ]
    boundary_plays = [
        (listener_id, 10, day(date_str))
        for listener_id in (1, 2, 3)
        for date_str in ("2000-01-01", "2079-01-01", "2079-01-02")
    ]
    plays_df = crowd["play_history"].union(
        make_df(spark, PLAY_HISTORY.ddl, edge_cases + boundary_plays)
    )
    block_lookup_rows = collect_sorted_rows(
        lookups.play_facts(crowd_star, plays_df, FIRST_RUN)
    )
    assert len(block_lookup_rows) == 640 * len(DAYS) + 2 + 6
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
    assert (
        collect_sorted_rows(lookups.play_facts(crowd_star, plays_df, FIRST_RUN))
        == block_lookup_rows
    )
    assert collect_sorted_rows(
        WarehouseMetrics(crowd_star, AS_OF).avg_monthly_plays()
    ) == [(3.0,)]


def test_top_fans_avoids_shuffling_plays_by_song(star, shuffles_of):
    song_artists_df = star["dim_song"].selectExpr(
        "song_key AS song", "source_artist_id AS artist_id"
    )
    fans_df = WarehouseMetrics(star, AS_OF)._fans(song_artists_df, 5)
    assert not any("(song" in shuffle for shuffle in shuffles_of(fans_df))
    assert collect_sorted_rows(fans_df) == [(1, "Bo", 27), (70, "Cy", 27)]


def test_bitmap_pruning_avoids_shuffling_history(spark, shuffles_of):
    history_df = make_df(spark, PLAY_HISTORY.ddl, [*PLAYS, (None, None, None)])
    feed_df = make_df(
        spark,
        "listener_id int, song_id bigint, play_date date",
        [*PLAYS[::7], (3, 10, DAYS[0])],
    )
    candidates_df = prune_by_bitmap(
        history_df, feed_df, "play_date", "listener_id", "song_id"
    )
    assert len(shuffles_of(candidates_df)) == 1
    assert collect_sorted_rows(candidates_df) == PLAYS[::7]


def test_dashboard_refresh_joins_counts_to_genres_once(
    spark, star, tmp_path, monkeypatch
):
    calls = []
    original_song_genres = WarehouseMetrics._song_genres
    monkeypatch.setattr(
        WarehouseMetrics,
        "_song_genres",
        lambda metrics: calls.append(metrics) or original_song_genres(metrics),
    )
    dashboard = refresh_dashboard(spark, star.root, tmp_path).dashboard
    assert len(calls) == 1
    assert collect_sorted_rows(dashboard["top_genre_timeline"]) == [
        ("Folk", f"2025-0{month}", 18) for month in (4, 5, 8)
    ]


def test_build_source_with_partition_buckets_preserves_all_rows(
    spark, tmp_path, writes
):
    extracts = make_inputs(
        spark,
        play_history=[*PLAYS, PLAYS[0], (1, None, None)],
        playlist_song=[*ENTRIES, (None, 10)] * 2,
    )
    source = build_source(
        spark, extracts, tmp_path, [PLAY_HISTORY, PLAYLIST_SONG], KeyPolicy.TRUST
    )
    assert writes == {"play_history": True, "playlist_song": True}
    assert all(
        collect_sorted_rows(source[name]) == collect_sorted_rows(extracts[name])
        for name in writes
    )


def test_small_delete_from_bucketed_table_avoids_shuffle(spark, tmp_path, writes):
    build_source(spark, make_inputs(spark, **TABLES), tmp_path, [PLAYLIST])
    with TableStore(spark, tmp_path).change() as txn:
        delete_keys(
            txn,
            "playlist",
            make_df(spark, "playlist_id bigint", [(60,), (61,), (None,)]),
            "playlist_id",
        )
    assert writes["playlist"]
    with txn.read_bucketed("playlist") as stored_df:
        assert collect_sorted_rows(stored_df) == TABLES["playlist"][2:]
