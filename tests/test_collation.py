"""Test string equality under different collations. All names and emails are fictional."""

import pytest

from playmart.ingest.build import build_source
from playmart.ingest.bulk_import import import_batch
from playmart.insights.charts import charts_by_name
from playmart.metrics.source import SourceMetrics
from playmart.metrics.warehouse import WarehouseMetrics
from playmart.operators.collation import (
    EXACT,
    IGNORE_CASE,
    IGNORE_CASE_AND_ACCENTS,
    canonicalize_spelling,
)
from playmart.operators.constraints import find_duplicate_values
from playmart.warehouse.load import load_warehouse
from tests.support import at, day, make_df, make_inputs, collect_sorted_rows

MAY, JUNE = day("2025-05-01"), day("2025-06-10")
NAMES = ["Zoe", "zoe ", " Zoe", "Zoë", "Zoë", "Ork", "Örk", None, None]


@pytest.fixture
def names(spark, many_partitions):
    return make_df(spark, "id bigint, name string", list(enumerate(NAMES))).repartition(
        3
    )


@pytest.mark.parametrize(
    ("collation", "repeated"),
    [
        (EXACT, []),
        (IGNORE_CASE, [("Zoe", 2)]),
        ("UNICODE_AI", [("Ork", 2), ("Zoe", 3)]),
        (IGNORE_CASE_AND_ACCENTS, [("Ork", 2), ("Zoe", 4)]),
        ("sv_CI_AI", [("Zoe", 3)]),
    ],
)
def test_duplicate_detection_respects_collation(names, collation, repeated):
    duplicates_df = find_duplicate_values(names, ["name"], collation=collation)
    assert (collect_sorted_rows(duplicates_df), duplicates_df.dtypes[0]) == (
        repeated,
        ("name", "string"),
    )


@pytest.mark.parametrize(
    "broadcast_limit", ["-1", "10m"], ids=["shuffled", "broadcast"]
)
def test_equivalent_names_are_canonicalized_to_first_spelling(
    names, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    expected = ["Zoe", "Zoe", " Zoe", "Zoe", "Zoe", "Ork", "Ork", None, None]
    assert collect_sorted_rows(
        canonicalize_spelling(names, ["name"], IGNORE_CASE_AND_ACCENTS)
    ) == list(enumerate(expected))


def test_accent_change_is_detected_unless_collation_is_accent_insensitive(
    spark, tmp_path
):
    def run_load(run_at, name, **options):
        source = make_inputs(spark, artist=[(1, name)], listener=[(1, name, None, MAY)])
        result = load_warehouse(
            spark,
            source,
            tmp_path,
            at(run_at),
            tables=["dim_artist", "dim_listener"],
            **options
        )
        return result.loaded().version, result.loaded()["dim_listener"].count()

    initial_state = run_load("2025-06-01", "Zoe")
    assert (
        run_load("2025-06-02", "ZOË ", collation=IGNORE_CASE_AND_ACCENTS)
        == initial_state
        == (1, 2)
    )
    assert run_load("2025-06-03", "Zoë") == (2, 3)
    assert run_load("2025-06-04", "Zoey", collation=IGNORE_CASE_AND_ACCENTS) == (3, 4)


@pytest.mark.usefixtures("many_partitions")
def test_import_rejects_accent_insensitive_duplicate_names(spark, tmp_path):
    import_rows = [
        (n, "artist", None, n, None, None, None, name, None, None)
        for n, name in enumerate(NAMES[1:7], start=2)
    ]
    build_source(spark, make_inputs(spark, artist=[(1, "Zoe")]), tmp_path)
    validated_df = import_batch(
        spark,
        make_inputs(spark, import_rows=import_rows)["import_rows"],
        tmp_path,
        IGNORE_CASE_AND_ACCENTS,
    )
    assert collect_sorted_rows(
        validated_df.where("verdict != 'duplicate_name'"), "entity_name", "verdict"
    ) == [
        (" Zoe", "accepted"),
        ("Ork", "accepted"),
    ]


@pytest.fixture(scope="module")
def catalog(spark):
    songs = [
        (1, "Hit", 1, 1),
        (2, "HIT ", 2, 2),
        (3, "Hít", 3, 3),
        (4, None, 1, None),
        (5, None, 2, 9),
    ]
    return make_inputs(
        spark,
        genre=[(1, "Folk"), (2, "FOLK"), (3, "Soul")],
        artist=[(1, "Ada"), (2, "ada"), (3, "Áda"), (4, "ADA")],
        song=songs,
        listener=[(1, "Bo", None, MAY), (2, "Di", None, MAY)],
        play_history=[
            (1, 1, JUNE),
            (1, 2, MAY),
            (1, 3, MAY),
            (2, 3, MAY),
            (1, 4, MAY),
            (1, 5, MAY),
            (2, 5, MAY),
        ],
    )


def test_charts_aggregate_spelling_variants_and_rank_ties_equally(catalog):
    assert collect_sorted_rows(charts_by_name(catalog)) == [
        ("artist", None, "Ada", None, 5, 2, 1),
        ("artist", None, "Áda", None, 2, 1, 2),
        ("genre", "FOLK", None, None, 2, 2, 1),
        ("genre", "Soul", None, None, 2, 1, 1),
        ("song", None, "Ada", None, 3, 2, 1),
        ("song", None, "Ada", "HIT ", 2, 2, 2),
        ("song", None, "Áda", "Hít", 2, 1, 2),
    ]
    song_chart_df = charts_by_name(catalog, IGNORE_CASE_AND_ACCENTS).where(
        "chart = 'song'"
    )
    assert collect_sorted_rows(
        song_chart_df, "place", "song_name", "play_count", "spellings"
    ) == [(1, "HIT ", 4, 3), (2, None, 3, 2)]


def test_source_and_warehouse_metrics_group_names_by_collation(
    spark, tmp_path, catalog
):
    snapshot = load_warehouse(
        spark, catalog, tmp_path, tables=["fact_play_history"]
    ).loaded()
    for metrics_cls, tables in ((SourceMetrics, catalog), (WarehouseMetrics, snapshot)):
        exact_metrics = metrics_cls(tables, JUNE)
        collated_metrics = metrics_cls(tables, JUNE, IGNORE_CASE_AND_ACCENTS)
        assert collect_sorted_rows(collated_metrics.top_songs(1)) == [
            ("Ada", "HIT ", 4)
        ]
        assert {("FOLK", 1), ("Folk", 1)} < set(
            collect_sorted_rows(exact_metrics.top_genres(9))
        )
        assert ("FOLK", 2) in collect_sorted_rows(collated_metrics.top_genres(9))
        # Source metrics identify lapsed genres by ID; warehouse metrics identify them by name.
        assert ("FOLK",) in collect_sorted_rows(exact_metrics.lapsed_genres())
        assert (("FOLK",) in collect_sorted_rows(collated_metrics.lapsed_genres())) == (
            metrics_cls is SourceMetrics
        )
        assert collect_sorted_rows(
            collated_metrics.top_song_timeline().where("song_name = 'HIT '"),
            "month",
            "play_count",
        ) == [
            ("2025-05", 3),
            ("2025-06", 1),
        ]
