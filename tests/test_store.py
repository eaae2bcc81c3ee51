from pathlib import Path
from types import SimpleNamespace

import pytest

from playmart.concurrency import run_concurrently
from playmart.errors import SchemaMismatchError
from playmart.scratch import ScratchScope, materialize, get_shared_dir
from playmart.sources.extracts import Extracts, open_tables, read_extract
from playmart.sources.model import GENRE, PLAY_HISTORY
from playmart.sources.rewrite import upsert
from playmart.sources.store import TableStore
from playmart.sources.table import Table
from tests.support import day, make_df, collect_sorted_rows, write_inputs

JANUARY = (1, 1, day("2025-01-31"))
FEBRUARY = (1, 1, day("2025-02-01"))


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, tmp_path / "a store")
    with store.change() as txn:
        txn.ensure(GENRE, PLAY_HISTORY)
        txn.append("genre", make_df(spark, GENRE.ddl, [(1, "Folk")]))
        txn.append(
            "play_history", make_df(spark, PLAY_HISTORY.ddl, [JANUARY, FEBRUARY])
        )
    return store


def get_input_files(df):
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_writes_are_visible_only_after_commit_and_old_snapshots_stay_readable(store):
    before = store.snapshot()
    with store.change() as txn:
        txn.replace(
            "genre",
            txn["genre"].selectExpr("genre_id", "upper(genre_name) AS genre_name"),
        )
        assert collect_sorted_rows(txn["genre"]) == [(1, "FOLK")]
        assert collect_sorted_rows(store.snapshot()["genre"]) == [(1, "Folk")]
    assert collect_sorted_rows(store.snapshot()["genre"]) == [(1, "FOLK")]
    assert collect_sorted_rows(before["genre"]) == [(1, "Folk")]


def test_failed_transaction_rolls_back(store):
    with pytest.raises(ZeroDivisionError), store.change() as txn:
        txn.append("genre", txn["genre"])
        raise ZeroDivisionError
    assert collect_sorted_rows(store.snapshot()["genre"]) == [(1, "Folk")]
    assert store.retired_folders() == []


def test_second_commit_fails_on_concurrent_writes(store):
    with pytest.raises(FileExistsError), store.change() as outer_txn:
        with store.change() as inner_txn:
            inner_txn.marks["winner"] = 1
        outer_txn.create(GENRE)
    assert collect_sorted_rows(store.snapshot()["genre"]) == [(1, "Folk")]


def test_emptying_a_partition_does_not_rewrite_others(store):
    before = store.snapshot()
    with store.change() as txn:
        txn.replace_partitions(
            "play_history", {"month_key=202502"}, txn["play_history"].limit(0)
        )
    after = store.snapshot()
    assert collect_sorted_rows(after["play_history"]) == [JANUARY]
    assert collect_sorted_rows(after.read_unshared("play_history", before)) == []
    assert collect_sorted_rows(before.read_unshared("play_history", after)) == [
        FEBRUARY
    ]


def test_compaction_rewrites_only_partitions_with_multiple_writes(spark, store):
    late_play = (2, 2, day("2025-02-02"))
    with store.change() as txn:
        txn.append("play_history", make_df(spark, PLAY_HISTORY.ddl, [late_play]))
    store.compact()
    assert collect_sorted_rows(store.snapshot()["play_history"]) == [
        JANUARY,
        FEBRUARY,
        late_play,
    ]
    assert [folder[-6:] for folder in store.retired_folders()] == ["202502", "202502"]


@pytest.mark.parametrize("bucketed_by", [(), ("k",)], ids=["whole", "bucketed"])
def test_parquet_files_match_table_after_each_upsert(spark, store, bucketed_by):
    table = Table("t", {"k": "bigint", "v": "string"}, bucketed_by=bucketed_by)
    steps = [
        ([], [(1, "a"), (1, "b"), (2, "c")], [(1, "a"), (1, "b"), (2, "c")]),
        ([(1,)], [(1, "d")], [(1, "d"), (2, "c")]),
        ([(2,), (2,)], [], [(1, "d")]),
        ([(2,)], [(2, "e")], [(1, "d"), (2, "e")]),
        ([(1,)], [(3, "f")], [(2, "e"), (3, "f")]),
    ]
    for keys, rows, expected in steps:
        with store.change() as txn:
            txn.ensure(table)
            upsert(
                txn,
                "t",
                make_df(spark, "k bigint", keys),
                make_df(spark, table.ddl, rows),
            )
        assert (
            collect_sorted_rows(store.snapshot()["t"])
            == collect_sorted_rows(spark.read.parquet(*store.snapshot().folders("t")))
            == expected
        )


def test_compaction_can_increase_bucket_count(spark, store):
    with store.change() as txn:
        txn.create(Table("t", {"id": "bigint"}, bucketed_by=("id",), buckets=2))
        txn.append("t", spark.range(200))
    store.compact(buckets=5)
    snapshot = store.snapshot()
    assert sorted(snapshot.partitions("t").elements()) == [
        f"bucket={bucket_id}" for bucket_id in range(5)
    ]
    assert store.retired_folders() == txn.folders("genre") + txn.folders("t")
    with snapshot.read_bucketed("t") as bucketed_df:
        assert bucketed_df.join(spark.range(200).hint("merge"), "id").count() == 200
    assert not spark.catalog.listTables(pattern="playmart_*")


@pytest.mark.parametrize(
    ("ddl", "complaint"),
    [
        ("genre_id bigint, title string", "genre_name is missing"),
        ("genre_id int, genre_name string", "genre_id is int"),
    ],
)
def test_read_extract_rejects_schema_mismatch(spark, tmp_path, ddl, complaint):
    make_df(spark, ddl, [(1, "Folk")]).write.parquet(str(tmp_path / "genre"))
    with pytest.raises(SchemaMismatchError, match=complaint):
        read_extract(spark, str(tmp_path / "genre"), GENRE)


def test_open_tables_detects_store_or_extracts(spark, store, tmp_path):
    assert sorted(open_tables(spark, store.root)) == ["genre", "play_history"]
    extracts = open_tables(spark, write_inputs(tmp_path / "extracts"))
    assert (
        isinstance(extracts, Extracts)
        and len(extracts) == 14
        and "dim_song" not in extracts
    )


def test_scratch_scope_deletes_its_own_tables_and_keeps_its_result(spark):
    unscoped_df = materialize(spark.range(1))
    with ScratchScope() as scope:
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(2)))
        result_df = scope.keep(scoped_df)
    assert not any(path.exists() for path in get_input_files(scoped_df))
    assert (unscoped_df.count(), result_df.count()) == (1, 2)
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in get_input_files(result_df)
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
