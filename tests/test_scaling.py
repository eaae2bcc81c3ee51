"""Tests for physical plan properties that only matter at scale."""

import re

import pytest

from playmart.ingest.build import build_source
from playmart.metrics.source import SourceMetrics
from playmart.metrics.warehouse import WarehouseMetrics
from playmart.operators.relational import skew_join, top_per_group
from playmart.operators.skipping import semi_join_batch
from playmart.plans.dates import AS_OF, FIRST_RUN
from playmart.scratch import materialize
from playmart.sources.extracts import Extracts
from playmart.streaming.plays import with_genre_name
from playmart.warehouse.load import load_warehouse
from playmart.warehouse.lookups import play_facts


@pytest.fixture(scope="module")
def source(spark, data_root):
    return Extracts(spark, data_root / "sf0.001")


@pytest.fixture(scope="module")
def star(spark, source, tmp_path_factory):
    return load_warehouse(spark, source, tmp_path_factory.mktemp("warehouse")).loaded()


@pytest.fixture
def explain(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def get_executed_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out

    return get_executed_plan


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast and lower the AQE thresholds so Spark plans small inputs like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


def test_source_metric_pushes_down_date_filter_and_prunes_columns(source, explain):
    plan = explain(SourceMetrics(source, AS_OF).top_songs_last_month())
    assert "GreaterThanOrEqual(play_date,2025-05-15)" in plan
    assert "ReadSchema: struct<song_id:bigint,play_date:date>" in plan


def test_warehouse_metric_prunes_month_partitions_and_columns(star, explain):
    plan = explain(WarehouseMetrics(star, AS_OF).listener_growth())
    assert re.search(r"PartitionFilters: \[[^]]*>= 202504[^]]*< 202506", plan)
    assert "ReadSchema: struct<listener_key:bigint>" in plan


def test_trailing_metrics_prune_month_partitions_of_stored_source(
    spark, source, tmp_path, explain
):
    partitioned = SourceMetrics(build_source(spark, source, tmp_path), AS_OF)
    unpartitioned = SourceMetrics(source, AS_OF)
    start_months = {
        "top_songs_last_month": 202505,
        "top_genres_last_quarter": 202503,
        "lapsed_genres": 202411,
        "listener_growth": 202504,
    }
    for name, month in start_months.items():
        assert re.search(
            rf"PartitionFilters: \[[^]]*>= {month}", explain(partitioned.compute(name))
        ), name
        assert (
            partitioned.compute(name).collect() == unpartitioned.compute(name).collect()
        )


@pytest.mark.usefixtures("as_if_large")
def test_top_song_title_lookup_does_not_shuffle_song_table(source, explain):
    assert "SortMergeJoin" not in explain(
        SourceMetrics(source, AS_OF).top_song_timeline()
    )


def test_metrics_avoid_python_udfs_windows_and_keyless_joins(source, star, explain):
    for metrics in (SourceMetrics(source, AS_OF), WarehouseMetrics(star, AS_OF)):
        for name in metrics.NAMES:
            assert not re.search(
                "EvalPython|Window|CartesianProduct|NestedLoop",
                explain(metrics.compute(name)),
            ), name


def test_top_per_group_applies_partial_limit_before_shuffle(source, explain):
    assert re.search(
        "WindowGroupLimit.*Partial",
        explain(top_per_group(source["song"], ["genre_id"], ["song_id"], 5)),
    )


@pytest.mark.usefixtures("as_if_large")
def test_fact_load_splits_skewed_listener_and_song_partitions(spark, star, explain):
    listener = star["dim_listener"].where("listener_key = 1").first()
    song = star["dim_song"].where("song_key = 1").first()
    plays_df = spark.range(60_000, numPartitions=8).selectExpr(
        f"if(id % 2 = 0, {listener.source_listener_id}, id % 997) AS listener_id",
        f"if(id % 3 > 0, {song.source_song_id}, id % 991) AS song_id",
        "date_add(DATE '2001-01-01', pmod(hash(id), 9000)) AS play_date",
    )
    assert (
        explain(play_facts(star, materialize(plays_df), FIRST_RUN)).count("skew=true")
        == 2
    )


@pytest.mark.usefixtures("as_if_large")
def test_skew_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, explain
):
    df = materialize(
        spark.range(60_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, id) AS k", "hash(id) AS v"
        )
    )
    assert "skew=true" in explain(
        skew_join(df, df.groupBy("k").count(), "k").groupBy("k").sum("v", "count")
    )


@pytest.mark.usefixtures("as_if_large")
def test_genre_stream_splits_skewed_song_partition(spark, source, explain):
    hot_key = source["song"].first().song_id
    plays_df = materialize(
        spark.range(60_000, numPartitions=8).selectExpr(
            f"if(id % 3 = 0, {hot_key}, id) AS song_id", "id"
        )
    )
    assert "skew=true" in explain(
        with_genre_name(
            plays_df,
            semi_join_batch(source["song"], plays_df, "song_id"),
            source["genre"],
        )
    )
