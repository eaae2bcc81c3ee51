"""Tests for the ingestion jobs that modify the stored source tables. Names and emails are synthetic."""

import random

import pytest

from playmart.errors import KeyViolationError
from playmart.ingest.build import build_source
from playmart.ingest.bulk_import import import_batch
from playmart.ingest.checked_edits import apply_validated_edits
from playmart.ingest.edit_logs import (
    EDITED_TABLES,
    apply_edit_logs,
    build_current_source,
)
from playmart.ingest.merging import merge_by_name, merge_duplicate_names
from playmart.ingest.play_feed import ingest_plays
from playmart.operators.collation import IGNORE_CASE
from playmart.quality.rules import check_source
from playmart.sources.keys import KeyPolicy
from playmart.sources.model import EDIT_LOGS, IMPORT_ROWS, INPUT_TABLES, PLAY_HISTORY
from playmart.sources.store import TableStore
from tests.awkward_inputs import make_edge_case_tables
from tests.support import at, collect_snapshot, day, make_inputs, collect_sorted_rows

JUNE = day("2025-06-16")
STORED = {
    "artist": [(1, "Ada")],
    "song": [(1, "Intro", 1, None)],
    "listener": [(1, "Bo", "bo@x.example", JUNE)],
    "play_history": [(1, 1, JUNE)],
}


def make_import_row(row_id, entity, **values):
    return tuple(
        {"row_id": row_id, "entity": entity, **values}.get(name)
        for name in IMPORT_ROWS.columns
    )


def test_rebuild_overwrites_tables(spark, tmp_path):
    build_source(spark, make_inputs(spark, genre=[(9, "Earlier")], **STORED), tmp_path)
    stored = collect_snapshot(
        build_source(spark, make_inputs(spark, **STORED), tmp_path)
    )
    assert stored == {**STORED, "genre": [], "playlist": [], "playlist_song": []}


@pytest.mark.parametrize(
    ("table", "rows"),
    [
        ("artist", [(1, "Ada"), (1, "Bo")]),
        ("artist", [(None, "Ada")]),
        ("artist", [(0, "Ada")]),
        ("playlist_song", [(1, None)]),
        ("play_history", [(1, 1, JUNE), (1, 1, JUNE)]),
    ],
)
def test_build_rejects_invalid_primary_keys(spark, tmp_path, table, rows):
    with pytest.raises(KeyViolationError, match=f"1 in {table}"):
        build_source(
            spark, make_inputs(spark, **{table: rows}), tmp_path, [INPUT_TABLES[table]]
        )
    assert TableStore(spark, tmp_path).snapshot().version == 0


def test_merge_copies_policy_deduplicates_plays(spark, tmp_path):
    duplicated_inputs = make_inputs(spark, play_history=[(1, 1, JUNE)] * 2)
    source = build_source(
        spark, duplicated_inputs, tmp_path, [PLAY_HISTORY], KeyPolicy.MERGE_COPIES
    )
    assert collect_sorted_rows(source["play_history"]) == [(1, 1, JUNE)]


def test_import_applies_rules_in_order_and_is_idempotent(spark, tmp_path):
    cases = [
        (
            make_import_row(
                1, "song", song_id=2, entity_name="Child before parent", artist_id=2
            ),
            "accepted",
        ),
        (make_import_row(2, "artist", artist_id=2, entity_name="  "), "bad_text"),
        (
            make_import_row(3, "artist", artist_id=2, entity_name="Cy", email=""),
            "accepted",
        ),
        (
            make_import_row(4, "artist", artist_id=3, entity_name="Ada"),
            "duplicate_name",
        ),
        (make_import_row(5, "artist", artist_id=3, entity_name="Di"), "duplicate_key"),
        (make_import_row(6, "artist", artist_id=4, entity_name="Di"), "accepted"),
        (make_import_row(7, "song", song_id=3, artist_id=3), "orphan"),
        (
            make_import_row(
                8, "play_history", listener_id=1, song_id=3, entity_date=JUNE
            ),
            "orphan",
        ),
        (
            make_import_row(
                9, "play_history", listener_id=1, song_id=2, entity_date=JUNE
            ),
            "accepted",
        ),
        (make_import_row(10, "listener", listener_id=2, entity_name=""), "missing"),
        (make_import_row(11, None), "bad_entity"),
    ]
    batch_df = make_inputs(spark, import_rows=[row for row, _ in cases])["import_rows"]
    store = TableStore(
        spark, build_source(spark, make_inputs(spark, **STORED), tmp_path).root
    )

    assert collect_sorted_rows(import_batch(spark, batch_df, store.root)) == [
        (*row, verdict) for row, verdict in cases
    ]
    stored = collect_snapshot(store.snapshot())
    assert stored["artist"] == [(1, "Ada"), (2, "Cy"), (4, "Di")]
    assert stored["play_history"] == [(1, 1, JUNE), (1, 2, JUNE)]
    assert stored["import_quarantine"] == [
        (*row, verdict) for row, verdict in cases if verdict != "accepted"
    ]

    import_batch(spark, batch_df, store.root)
    assert collect_snapshot(store.snapshot()) == stored


def test_ingest_plays_deduplicates_and_quarantines_invalid_events(spark, tmp_path):
    first_ts = at("2025-06-20 08:00")
    second_ts = at("2025-06-21 08:00")
    invalid_events = [
        (4, None, 1, first_ts, first_ts),
        (4, None, 1, first_ts, first_ts),
        (5, 1, 9, first_ts, second_ts),
    ]
    valid_events = [
        (1, 1, 1, at("2025-06-16 23:59"), first_ts),
        (2, 1, 1, at("1970-01-01 00:00"), second_ts),
        (3, 1, 1, at("1970-01-01 09:00"), first_ts),
    ]
    feed_df = make_inputs(spark, play_feed=valid_events + invalid_events)["play_feed"]
    store = TableStore(
        spark, build_source(spark, make_inputs(spark, **STORED), tmp_path).root
    )

    assert collect_sorted_rows(ingest_plays(spark, feed_df, store.root)) == [
        (first_ts.date(), "accepted", 1),
        (first_ts.date(), "known", 1),
        (first_ts.date(), "missing", 2),
        (second_ts.date(), "orphan", 1),
        (second_ts.date(), "repeat", 1),
    ]
    stored = collect_snapshot(store.snapshot())
    assert stored["play_history"] == [(1, 1, day("1970-01-01")), (1, 1, JUNE)]
    assert [row[:-1] for row in stored["play_feed_quarantine"]] == invalid_events

    ingest_plays(spark, feed_df, store.root)
    assert collect_snapshot(store.snapshot()) == stored


def test_apply_edit_logs_is_idempotent(spark, tmp_path):
    tables = make_inputs(spark, **make_edge_case_tables(seed=2))
    before = collect_snapshot(build_source(spark, tables, tmp_path))
    after_first_run = collect_snapshot(apply_edit_logs(spark, tables, tmp_path))
    assert (
        before
        != after_first_run
        == collect_snapshot(apply_edit_logs(spark, tables, tmp_path))
    )


def test_out_of_order_edit_log_batches_match_single_run(spark, tmp_path):
    tables = make_edge_case_tables(seed=4)
    rng = random.Random(4)
    shuffled_logs = {
        log.name: rng.sample(tables[log.name], len(tables[log.name]))
        for log in EDIT_LOGS
    }
    build_source(spark, make_inputs(spark, **tables), tmp_path)
    for batch_index in range(3):
        logs = make_inputs(
            spark, **{log: rows[batch_index::3] for log, rows in shuffled_logs.items()}
        )
        stored = apply_edit_logs(spark, logs, tmp_path)
    expected = build_current_source(make_inputs(spark, **tables))
    for table in EDITED_TABLES:
        assert collect_sorted_rows(stored[table.name]) == collect_sorted_rows(
            expected[table.name]
        )


def test_case_insensitive_import_rejects_duplicate_names(spark, tmp_path):
    build_source(spark, make_inputs(spark, **STORED), tmp_path)
    names = ["ADA ", " Ada", "Cy", "cy"]
    rows = [
        make_import_row(row_id, "artist", artist_id=row_id, entity_name=name)
        for row_id, name in enumerate(names, start=2)
    ]
    result_df = import_batch(
        spark,
        make_inputs(spark, import_rows=rows)["import_rows"],
        tmp_path,
        collation=IGNORE_CASE,
    )
    assert collect_sorted_rows(
        result_df.where("verdict = 'duplicate_name'"), "entity_name"
    ) == [("ADA ",), ("cy",)]
    assert collect_sorted_rows(TableStore(spark, tmp_path).snapshot()["artist"]) == [
        (1, "Ada"),
        (3, " Ada"),
        (4, "Cy"),
    ]


def test_validated_edits_pass_quality_checks_and_rejects_are_quarantined_once(
    spark, tmp_path
):
    def make_edit(entity, key, name, is_delete=False, artist_id=None):
        return (
            is_delete,
            entity,
            None,
            artist_id if entity == "song" else key,
            key,
            None,
            None,
            name,
        )

    expected = {
        make_edit("Artist", 5, "Eve"): "bad_entity",
        make_edit("artist", 5, None): "missing",
        make_edit("artist", 5, "  "): "bad_text",
        make_edit("artist", 3, "Draft"): "superseded",
        make_edit("song", 3, "Before its artist", artist_id=3): "accepted",
        make_edit("artist", 3, "Di"): "accepted",
        make_edit("artist", 4, "Di"): "duplicate_name",
        make_edit("artist", 6, "Ada"): "duplicate_name",
        make_edit("song", 4, "Of a refused artist", artist_id=4): "orphan",
        make_edit("song", 1, None, is_delete=True): "referenced",
        make_edit("artist", 1, None, is_delete=True): "referenced",
        make_edit("artist", 2, None, is_delete=True): "accepted",
        make_edit("song", 2, None, is_delete=True): "accepted",
    }
    stored = STORED | {
        "artist": [(1, "Ada"), (2, "Cy")],
        "song": [(1, "Intro", 1, None), (2, "Unplayed", 2, None)],
    }
    build_source(spark, make_inputs(spark, **stored), tmp_path)
    edits = [
        (edit_id, at("2025-06-20"), *values) for edit_id, values in enumerate(expected)
    ]
    for _ in range(2):
        result_df = apply_validated_edits(
            spark, make_inputs(spark, catalog_edits=edits + edits[:2]), tmp_path
        )
        assert collect_sorted_rows(result_df, "edit_id", "verdict") == list(
            enumerate(expected.values())
        )
    source = TableStore(spark, tmp_path).snapshot()
    assert (
        collect_sorted_rows(source["artist"]),
        collect_sorted_rows(source["song"], "song_id"),
    ) == ([(1, "Ada"), (3, "Di")], [(1,), (3,)])
    assert collect_sorted_rows(check_source(source).where("bad_rows > 0")) == []
    edits_with_verdicts = [
        (*row, verdict) for row, verdict in zip(edits, expected.values())
    ]
    assert (
        collect_sorted_rows(source["catalog_edits_quarantine"])
        == edits_with_verdicts[:3] + edits_with_verdicts[6:11]
    )


def test_merge_by_name_remaps_foreign_keys_and_is_idempotent(spark, tmp_path):
    build_source(spark, make_inputs(spark, **STORED), tmp_path)
    expected = {
        make_import_row(1, "song", song_id=70, entity_name="INTRO ", artist_id=50): (
            "present",
            1,
        ),
        make_import_row(
            2, "song", song_id=71, entity_name="Intro", artist_id=1, genre_id=9
        ): ("inserted", 2),
        make_import_row(3, "artist", artist_id=50, entity_name="ada"): ("present", 1),
        make_import_row(4, "artist", artist_id=1, entity_name="Cy "): ("inserted", 2),
        make_import_row(5, "artist", artist_id=52, entity_name="CY"): ("present", 2),
        make_import_row(6, "genre", genre_id=9, entity_name="Folk"): ("inserted", 1),
        make_import_row(7, "listener", listener_id=60, entity_name="Di"): (
            "rejected",
            None,
        ),
        make_import_row(8, "playlist", entity_name="Mix", listener_id=60): (
            "rejected",
            None,
        ),
        make_import_row(
            9, "listener", listener_id=61, entity_name="di", entity_date=JUNE
        ): ("inserted", 2),
        make_import_row(10, "playlist", entity_name="Mix", listener_id=1): (
            "inserted",
            1,
        ),
    }
    batch_df = make_inputs(spark, import_rows=list(expected))["import_rows"]
    assert [
        row[2:] for row in collect_sorted_rows(merge_by_name(spark, batch_df, tmp_path))
    ] == list(expected.values())
    merged = collect_snapshot(TableStore(spark, tmp_path).snapshot())
    assert (merged["artist"][1:], merged["song"][1:]) == (
        [(2, "Cy ")],
        [(2, "Intro", 2, 1)],
    )
    assert merged["merge_quarantine"] == list(expected)[6:8]
    merge_by_name(spark, batch_df, tmp_path)
    assert collect_snapshot(TableStore(spark, tmp_path).snapshot()) == merged


def test_merge_duplicate_names_cascades_to_songs_and_plays_and_is_idempotent(
    spark, tmp_path
):
    tables_with_duplicates = {
        "artist": [(1, "Ada"), (2, "ADA "), (3, " Ada")],
        "song": [
            (1, "Intro", 2, None),
            (2, "intro", 1, 9),
            (3, "Intro", None, None),
            (4, "Intro", None, None),
        ],
        "play_history": [(1, 1, JUNE), (1, 2, JUNE), (7, 2, JUNE)],
    }
    build_source(spark, make_inputs(spark, **STORED | tables_with_duplicates), tmp_path)
    counts_df = merge_duplicate_names(spark, tmp_path).where("removed > 0")
    assert collect_sorted_rows(counts_df) == [
        ("artist", 0, 1, 2),
        ("play_history", 2, 1, 2),
        ("song", 1, 1, 3),
    ]
    merged = collect_snapshot(TableStore(spark, tmp_path).snapshot())
    assert (merged["song"][0], merged["play_history"]) == (
        (1, "Intro", 1, None),
        [(1, 1, JUNE), (7, 1, JUNE)],
    )
    assert merged["merged_ids"] == [("artist", 2, 1), ("song", 2, 1)]
    merge_duplicate_names(spark, tmp_path)
    assert collect_snapshot(TableStore(spark, tmp_path).snapshot()) == merged
