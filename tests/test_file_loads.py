"""Test that incremental loads read only unprocessed play files. All names are fictional."""

import os
import random
import shutil
from itertools import product

import pyarrow.parquet as pq
import pytest

from playmart.ingest.build import build_source
from playmart.ingest.play_feed import ingest_plays
from playmart.sources.extracts import Extracts
from playmart.sources.keys import KeyPolicy
from playmart.sources.model import INPUT_TABLES
from playmart.sources.store import TableStore
from playmart.warehouse import ledger
from playmart.warehouse.load import load_warehouse
from tests.support import make_arrow_table, at, day, make_inputs, collect_sorted_rows
from tests.test_warehouse import plays

OLD = day("2024-02-29")
MAY = day("2025-05-20")
JUNE = day("2025-06-10")
NOON = at("2025-06-10 12:00")
BO = (5, "Bo", None, OLD)
DI = (6, "Di", None, OLD)
SONGS = [(10, "Intro", None, 1), (20, "Outro", None, 2)]
FIRST_FILE_ROWS = [(5, 10, MAY), (5, 20, MAY), (6, 10, MAY)]


@pytest.fixture
def put(tmp_path):
    """Seed the extracts with Bo, two songs and ``FIRST_FILE_ROWS``, and return a function that writes one extract file."""

    def write_extract(table, file_stem, rows):
        path = tmp_path / "the extracts" / f"{table}.parquet" / f"{file_stem}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(INPUT_TABLES[table].ddl, rows), path)
        return path

    seed_rows = {
        "genre": [(1, "Folk"), (2, "Soul")],
        "song": SONGS,
        "listener": [BO],
        "play_history": FIRST_FILE_ROWS,
    }
    for table in INPUT_TABLES:
        write_extract(table, "first", seed_rows.get(table, []))
    return write_extract


@pytest.fixture
def load(spark, tmp_path, put):
    def run_load(
        source=tmp_path / "the extracts",
        keys=KeyPolicy.REFUSE,
        tables=("fact_play_history",),
    ):
        return load_warehouse(
            spark, source, tmp_path / "warehouse", tables=tables, keys=keys
        )

    return run_load


def corrupt_data_pages(path):
    """Zero out a Parquet file's data pages, preserving its size, timestamps and footer (which holds the schema)."""
    file_stat = path.stat()
    footer = path.read_bytes()[-pq.read_metadata(path).serialized_size - 8 :]
    path.write_bytes(footer.rjust(file_stat.st_size, b"\0"))
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def test_skips_processed_files_and_loads_late_arriving_plays(put, load):
    processed_file = put("play_history", "first", FIRST_FILE_ROWS)
    initial_snapshot = load().loaded()
    corrupt_data_pages(processed_file)
    assert load().loaded().version == initial_snapshot.version

    put("listener", "second", [(7, "Ed", None, JUNE)])
    put("play_history", "second", [(5, 10, OLD), (5, 10, MAY), (7, 20, JUNE)])
    snapshot = load(keys=KeyPolicy.TRUST).loaded()
    assert plays(snapshot) == [(5, 10, OLD), (5, 10, MAY), (5, 20, MAY), (7, 20, JUNE)]
    assert collect_sorted_rows(snapshot["loaded_play_files"], "play_count") == [
        (3,),
        (3,),
    ]


def test_reprocesses_overwritten_file(put, load):
    load().loaded()
    put("play_history", "first", [(5, 10, JUNE), *FIRST_FILE_ROWS[1:]])
    assert plays(load().loaded()) == [(5, 10, MAY), (5, 10, JUNE), (5, 20, MAY)]


def test_rejects_duplicate_of_processed_file(put, load):
    processed_file = put("play_history", "first", FIRST_FILE_ROWS)
    load().loaded()
    shutil.copy(processed_file, processed_file.with_stem("copy"))
    assert load().outcome == "refused"


def test_deferred_play_loads_once_when_listener_arrives_unless_deleted_from_source(
    put, load
):
    put("play_history", "second", [(6, 20, OLD)])
    assert collect_sorted_rows(load().loaded()["waiting_plays"]) == [
        (6, 10, MAY),
        (6, 20, OLD),
    ]
    put("play_history", "second", [(6, 20, MAY)])
    put("listener", "second", [DI])
    snapshot = load().loaded()
    assert (
        plays(snapshot) == [*FIRST_FILE_ROWS, (6, 20, MAY)]
        and snapshot["waiting_plays"].isEmpty()
    )


def test_filtered_input_does_not_mark_files_as_processed(spark, tmp_path, load):
    extracts = Extracts(spark, tmp_path / "the extracts")
    load(
        dict(extracts)
        | {"play_history": extracts["play_history"].where("song_id = 10")}
    ).loaded()
    assert plays(load().loaded()) == FIRST_FILE_ROWS[:2]


def test_source_compaction_does_not_trigger_row_level_comparison(spark, tmp_path, load):
    source = TableStore(
        spark, build_source(spark, tmp_path / "the extracts", tmp_path / "source").root
    )
    load(source.root).loaded()
    feed_df = make_inputs(
        spark,
        play_feed=[(1, 5, 10, at("2025-05-21 08:00"), NOON), (2, 5, 10, NOON, NOON)],
    )["play_feed"]
    ingest_plays(spark, feed_df, source.root)
    snapshot = load(source.root).loaded()
    assert len(plays(snapshot)) == 4

    source.compact()
    source_tables = source.snapshot()
    changes = ledger.PlayChanges.find(
        snapshot, source_tables["play_history"], source_tables.folders("play_history")
    )
    assert (changes.scan.is_addition, changes.days) == (False, {})
    snapshot = load(source.root).loaded()
    assert (
        ledger.PlayChanges.find(
            snapshot,
            source_tables["play_history"],
            source_tables.folders("play_history"),
        )
        is None
    )


def test_facts_match_reference_model_as_files_and_dimensions_change(put, load):
    rng = random.Random(5)
    rows_by_file = {"first": FIRST_FILE_ROWS}
    expected = set()
    listener_ids, song_ids = {5}, {10, 20}
    candidate_plays = list(product(range(5, 11), (10, 30, 40), (OLD, MAY, JUNE)))
    for run_index, file_stem in enumerate(["a", "b", None, "a", "c", "b", None]):
        if file_stem:
            rows_by_file[file_stem] = rng.sample(candidate_plays, 9)
            put("play_history", file_stem, rows_by_file[file_stem])
        if run_index % 3:
            listener_ids.add(5 + run_index)
            put("listener", run_index, [(5 + run_index, "Di", None, OLD)])
        elif run_index:
            song_ids.add(song_id := 20 + 10 * run_index // 3)
            put("song", run_index, [(song_id, None, None, None)])
        expected |= {
            play
            for rows in rows_by_file.values()
            for play in rows
            if play[0] in listener_ids and play[1] in song_ids
        }
        assert plays(load(keys=KeyPolicy.MERGE_COPIES).loaded()) == sorted(
            expected
        ), run_index
