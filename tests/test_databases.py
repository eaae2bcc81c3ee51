"""Test publishing table stores as named catalog databases. All names are fictional."""

import uuid

import pytest

from playmart.errors import InputRefused
from playmart.plans.warehouse import publish_named_databases
from playmart.sources import external
from playmart.sources.databases import open_database
from playmart.sources.store import TableStore
from tests.support import day, collect_sorted_rows, write_inputs
from tests.test_warehouse import MAY, SECOND, SOURCE


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, tmp_path / "it's a store")
    store.save("numbers", spark.range(1))
    return store


@pytest.fixture
def database(store):
    store.publish_as(name := f"test_{uuid.uuid4().hex}")
    return name


def test_previous_version_stays_readable_during_and_after_publish(
    spark, store, database, monkeypatch
):
    in_flight_df = spark.table(f"{database}.numbers")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(external, "_values", lambda *_: 1 / 0)
        store.save("numbers", spark.range(0, 2, numPartitions=1))
    assert spark.table(f"{database}.numbers").count() == 1
    store.compact()
    assert (in_flight_df.count(), spark.table(f"{database}.numbers").count()) == (1, 2)


def test_catalog_retains_two_versions_and_drop_database_preserves_data(
    spark, store, database
):
    version_dfs = [store.save("numbers", spark.range(count)) for count in (2, 3, 4)]
    assert len(open_database(spark, f"{database}_files")) == 2
    for name in (database, f"{database}_files"):
        spark.sql(f"DROP DATABASE {name} CASCADE")
    assert [
        df.count() for df in (*version_dfs, store.save("numbers", spark.range(5)))
    ] == [2, 3, 4, 5]


def test_publish_rejects_invalid_name_name_conflict_and_missing_table(
    spark, tmp_path, store, database
):
    with pytest.raises(InputRefused, match="no database name"):
        store.publish_as("two words")
    with pytest.raises(InputRefused, match="has no dim_song"):
        store.publish_as(database, ["dim_song"])
    with pytest.raises(InputRefused, match="does not show"):
        TableStore(spark, tmp_path / "another").publish_as(database)
    assert TableStore(spark, f"file://{store.root}/").publish_as(database, []) == []


def test_warehouse_retains_deleted_members_and_source_retains_unloadable_rows(
    spark, tmp_path
):
    extracts_dir = write_inputs(
        tmp_path,
        **SOURCE,
        listener_edits=[
            (1, SECOND, False, 5, "Renamed", None, MAY),
            (2, SECOND, False, 6, "Di", None, MAY),
        ],
        catalog_edits=[(1, SECOND, True, "artist", None, 2, None, None, None, "Cy")],
        entry_edits=[(1, SECOND, True, 7, 10), (2, SECOND, False, 7, 99)],
        play_feed=[
            (1, 6, 10, SECOND, SECOND),
            (2, 99, 10, SECOND, SECOND),
            (3, None, 10, SECOND, SECOND),
        ],
    )
    reconciliation_df = publish_named_databases(spark, extracts_dir)
    assert reconciliation_df.count() == 14
    assert collect_sorted_rows(
        reconciliation_df.where("source_only + warehouse_only > 0")
    ) == [
        ("after", "artist", 1, 0, 1),
        ("after", "play_history", 2, 1, 0),
        ("after", "playlist_song", 1, 1, 0),
        ("before", "artist", 1, 0, 1),
        ("before", "listener", 1, 1, 0),
        ("before", "play_history", 1, 2, 0),
        ("before", "playlist_song", 1, 1, 1),
    ]
