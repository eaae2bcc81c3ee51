"""Test that incremental loads read and rewrite minimal data. All names are fictional."""

import pytest

from playmart.ingest.build import build_source
from playmart.ingest.edit_logs import apply_edit_logs
from playmart.operators.scd import HISTORY_END
from playmart.sources.store import BUCKETS_SETTING, Transaction
from playmart.warehouse import dimensions, facts
from playmart.warehouse.load import load_warehouse
from playmart.warehouse.schema import LOADED_TABLES
from tests.support import at, day, make_inputs, collect_sorted_rows

RUNS = [at(f"2025-06-0{day_of_month} 10:00") for day_of_month in range(1, 5)]
IDS, JOINED = range(1, 41), day("2025-01-01")
SOURCE = {
    "artist": [(n, f"Artist {n}") for n in IDS],
    "song": [(n, f"Song {n}", n, None) for n in IDS],
    "listener": [(n, f"Listener {n}", None, JOINED) for n in IDS],
    "playlist": [(n, f"Playlist {n}", n) for n in IDS],
    "playlist_song": [(1, n) for n in IDS],
}


@pytest.fixture
def load(spark, tmp_path):
    def run_load(run_index, table, **overrides):
        source = make_inputs(spark, **SOURCE | overrides)
        return load_warehouse(
            spark,
            source,
            tmp_path / "it's a warehouse",
            RUNS[run_index],
            tables=[table],
        ).loaded()

    return run_load


def rename_first_member(table, new_name):
    (member_id, _, *other_fields), *other_rows = SOURCE[table]
    return {table: [(member_id, new_name, *other_fields), *other_rows]}


def get_removed_folders(before, after, table):
    return set(before.folders(table)) - set(after.folders(table))


def test_single_row_change_rewrites_one_bucket_as_plain_parquet(spark, load):
    before = load(0, "fact_playlist_song")
    changes = (
        rename_first_member("artist", "New")
        | rename_first_member("listener", "New")
        | {"playlist_song": SOURCE["playlist_song"][1:]}
    )
    after = load(1, "fact_playlist_song", **changes)
    for table in (
        "dim_artist",
        "dim_song",
        "dim_listener",
        "dim_playlist",
        "fact_playlist_song",
    ):
        assert (
            len(before.folders(table)),
            len(get_removed_folders(before, after, table)),
        ) == (4, 1), table
        parquet_df = spark.read.option("basePath", f"{after.root}/{table}").parquet(
            *after.folders(table)
        )
        assert collect_sorted_rows(
            LOADED_TABLES[table].conform(parquet_df)
        ) == collect_sorted_rows(after[table])
    assert collect_sorted_rows(
        after["dim_song"].where("updated_dt > '2025-06-02'"), "song_key", "artist_name"
    ) == [(1, "New")]
    assert collect_sorted_rows(after["fact_playlist_song"]) == [
        (1, n, RUNS[0]) for n in IDS[1:]
    ]


def test_expired_scd2_versions_are_appended_and_never_read_or_rewritten(
    load, monkeypatch
):
    def get_history_folders(snapshot):
        return [
            folder
            for folder in snapshot.folders("dim_listener")
            if "is_current=false" in folder
        ]

    load(0, "dim_listener")
    before = load(1, "dim_listener", **rename_first_member("listener", "Second"))
    accessed_folders = []
    original_folders = Transaction.folders
    with monkeypatch.context() as patch:
        patch.setattr(
            Transaction,
            "folders",
            lambda *args: (
                paths := original_folders(*args),
                accessed_folders.extend(paths),
            )[0],
        )
        after = load(2, "dim_listener", **rename_first_member("listener", "Third"))
    assert accessed_folders and not set(accessed_folders) & set(
        get_history_folders(before)
    )
    assert after.version == before.version + 1
    assert (
        get_history_folders(after)[:1] == get_history_folders(before)
        and len(get_history_folders(after)) == 2
    )
    assert collect_sorted_rows(
        after["dim_listener"].where("source_listener_id = 1"),
        "listener_key",
        "is_current",
        "to_dt",
    ) == [
        (1, False, at("2025-06-02 09:59")),
        (41, False, at("2025-06-03 09:59")),
        (42, True, HISTORY_END),
    ]


def iter_bucketed_scans(plan, is_shuffled=False):
    """Yield whether each bucketed scan in a physical plan has a downstream exchange."""
    if plan.nodeName().startswith("Scan parquet") and plan.bucketedScan():
        yield is_shuffled
    for index in range(plan.children().size()):
        yield from iter_bucketed_scans(
            plan.children().apply(index), is_shuffled or "Exchange" in plan.nodeName()
        )


def test_existing_rows_are_compared_and_rewritten_without_shuffle(
    load, configure, monkeypatch
):
    load(0, "fact_playlist_song")
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "7"}
    )
    shuffle_flags = []
    original_append = Transaction.append

    def record_scans(df):
        shuffle_flags.extend(
            iter_bucketed_scans(df._jdf.queryExecution().executedPlan())
        )
        return df

    for module in (dimensions, facts):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda rows, original_materialize=module.materialize: original_materialize(
                record_scans(rows)
            ),
        )
    monkeypatch.setattr(
        Transaction,
        "append",
        lambda self, name, rows, **kwargs: original_append(
            self, name, record_scans(rows), **kwargs
        ),
    )
    snapshot = load(
        1,
        "fact_playlist_song",
        **rename_first_member("song", "New"),
        playlist_song=[(2, n) for n in IDS],
    )
    # Seven scans: the four populated dimensions and the fact table are compared, and two of them are rewritten.
    assert shuffle_flags == [False] * 7
    assert collect_sorted_rows(snapshot["fact_playlist_song"]) == [
        (2, n, RUNS[1]) for n in IDS
    ]


def test_bucket_config_change_preserves_bucket_count_and_bounds_file_count(
    load, configure
):
    load(0, "dim_artist")
    configure({BUCKETS_SETTING: "3"})
    for run_index in (1, 2, 3):
        snapshot = load(
            run_index,
            "dim_artist",
            artist=[(n, f"Take {run_index}") for n in IDS[:: run_index + 1]],
        )
    assert (
        len(snapshot.folders("dim_artist")) == 4
        and len(snapshot["dim_artist"].inputFiles()) <= 8
    )
    assert collect_sorted_rows(
        snapshot["dim_artist"].where("source_artist_id BETWEEN 1 AND 4"),
        "artist_name",
        "source_artist_id",
    ) == [
        ("Artist 2", 2),
        ("Take 1", 3),
        ("Take 2", 4),
        ("Take 3", 1),
    ]


def test_int_ids_map_to_same_bucket_as_bigint_ids(spark, load):
    root = load(0, "dim_artist").root
    artist_df = spark.range(1, 2).selectExpr(
        "int(id) AS artist_id", "'New' AS artist_name"
    )
    for batch_df in (
        artist_df,
        artist_df.selectExpr("artist_id + 1 AS artist_id", "artist_name"),
    ):
        snapshot = load_warehouse(
            spark, {"artist": batch_df}, root, tables=["dim_artist"]
        ).loaded()
    assert snapshot["dim_artist"].count() == len(IDS) + 1


def test_single_edit_rewrites_one_source_bucket(spark, tmp_path):
    before = build_source(spark, make_inputs(spark, **SOURCE), tmp_path)
    after = apply_edit_logs(
        spark, make_inputs(spark, entry_edits=[(1, RUNS[0], True, 1, 1)]), tmp_path
    )
    assert [
        table for table in before for _ in get_removed_folders(before, after, table)
    ] == ["playlist_song"]
    assert (
        collect_sorted_rows(after["playlist_song"]) == SOURCE["playlist_song"][1:]
        and len(after.folders("playlist_song")) == 4
    )
