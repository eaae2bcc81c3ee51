"""Plans that compute the business metrics.

Each ``dw_`` plan first loads the star schema tables that its metric reads. To query an existing
warehouse, use ``WarehouseMetrics`` directly.
"""

from pyspark.sql import DataFrame, SparkSession

from playmart.concurrency import run_concurrently
from playmart.metrics import report
from playmart.metrics.source import SourceMetrics
from playmart.metrics.warehouse import WarehouseMetrics
from playmart.plans.dates import AS_OF
from playmart.plans.warehouse import load_star
from playmart.scratch import new_scratch_path
from playmart.sources.extracts import Extracts
from playmart.sources.store import Snapshot
from playmart.warehouse.schema import LOADED_TABLES


def source_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sixteen source metrics and return their row counts."""
    return report.summarize_report(_source_report(spark, data_dir), SourceMetrics.NAMES)


def warehouse_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse with listener history, write all seventeen metrics and return their row counts."""
    return report.summarize_report(
        _warehouse_report(spark, data_dir), WarehouseMetrics.NAMES
    )


def compare_metric_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source and warehouse reports and count matched and unmatched rows per metric."""
    reports = run_concurrently(
        spark,
        lambda: _source_report(spark, data_dir),
        lambda: _warehouse_report(spark, data_dir),
    )
    return report.compare_reports(*reports)


def src_avg_monthly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plays per listener and active month, from the source tables."""
    return _source(spark, data_dir).avg_monthly_plays()


def src_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most played songs, from the source tables."""
    return _source(spark, data_dir).top_songs()


def src_new_listener_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays by listeners who signed up in the trailing year, from the source tables."""
    return _source(spark, data_dir).new_listener_plays()


def src_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most played genres, from the source tables."""
    return _source(spark, data_dir).top_genres()


def src_top_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top three listeners of the five most played artists, from the source tables."""
    return _source(spark, data_dir).top_fans()


def src_top_songs_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most played songs of the trailing month, from the source tables."""
    return _source(spark, data_dir).top_songs_last_month()


def src_top_genres_last_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most played genres of the trailing three months, from the source tables."""
    return _source(spark, data_dir).top_genres_last_quarter()


def src_lapsed_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres that have not been played for a month, from the source tables."""
    return _source(spark, data_dir).lapsed_genres()


def src_monthly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per month, from the source tables."""
    return _source(spark, data_dir).monthly_plays()


def src_top_song_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly plays of the five most played songs, from the source tables."""
    return _source(spark, data_dir).top_song_timeline()


def src_top_genre_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly plays of the five most played genres, from the source tables."""
    return _source(spark, data_dir).top_genre_timeline()


def src_listener_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three listeners with the largest increase in plays last month, from the source tables."""
    return _source(spark, data_dir).listener_growth()


def src_play_to_playlist_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three songs with the highest play-to-playlist ratio, from the source tables."""
    return _source(spark, data_dir).play_to_playlist_ratio()


def src_incomplete_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners without a name or email, from the source tables."""
    return _source(spark, data_dir).incomplete_listeners()


def src_incomplete_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playlists without a name or a named owner, from the source tables."""
    return _source(spark, data_dir).incomplete_playlists()


def src_incomplete_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs without a name, artist or genre, from the source tables."""
    return _source(spark, data_dir).incomplete_songs()


def dw_avg_monthly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean plays per listener and active month, from the warehouse."""
    return _warehouse_metrics(
        spark, data_dir, "fact_play_history", with_history=True
    ).avg_monthly_plays()


def dw_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most played songs, from the warehouse."""
    return _warehouse_metrics(spark, data_dir, "fact_play_history").top_songs()


def dw_new_listener_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays by listeners who signed up in the trailing year, from the warehouse."""
    return _warehouse_metrics(
        spark, data_dir, "fact_play_history", with_history=True
    ).new_listener_plays()


def dw_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most played genres, from the warehouse."""
    return _warehouse_metrics(spark, data_dir, "fact_play_history").top_genres()


def dw_top_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top three listeners of the five most played artists, from the warehouse."""
    return _warehouse_metrics(
        spark, data_dir, "fact_play_history", with_history=True
    ).top_fans()


def dw_top_songs_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most played songs of the trailing month, from the warehouse."""
    return _warehouse_metrics(
        spark, data_dir, "fact_play_history"
    ).top_songs_last_month()


def dw_top_genres_last_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most played genres of the trailing three months, from the warehouse."""
    return _warehouse_metrics(
        spark, data_dir, "fact_play_history"
    ).top_genres_last_quarter()


def dw_lapsed_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres that have not been played for a month, from the warehouse."""
    return _warehouse_metrics(spark, data_dir, "fact_play_history").lapsed_genres()


def dw_monthly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per month, from the warehouse."""
    return _warehouse_metrics(spark, data_dir, "fact_play_history").monthly_plays()


def dw_top_song_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly plays of the five most played songs, from the warehouse."""
    return _warehouse_metrics(spark, data_dir, "fact_play_history").top_song_timeline()


def dw_top_genre_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly plays of the five most played genres, from the warehouse."""
    return _warehouse_metrics(spark, data_dir, "fact_play_history").top_genre_timeline()


def dw_listener_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three listeners with the largest increase in plays last month, from the warehouse."""
    return _warehouse_metrics(
        spark, data_dir, "fact_play_history", with_history=True
    ).listener_growth()


def dw_play_to_playlist_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three songs with the highest play-to-playlist ratio, from the warehouse."""
    return _warehouse_metrics(
        spark, data_dir, "fact_play_history", "fact_playlist_song"
    ).play_to_playlist_ratio()


def dw_incomplete_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners without a name or email, from the warehouse."""
    return _warehouse_metrics(
        spark, data_dir, "dim_listener", with_history=True
    ).incomplete_listeners()


def dw_incomplete_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playlists without a name or a named owner, from the warehouse."""
    return _warehouse_metrics(
        spark, data_dir, "dim_playlist", with_history=True
    ).incomplete_playlists()


def dw_incomplete_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs without a name, artist or genre, from the warehouse."""
    return _warehouse_metrics(spark, data_dir, "dim_song").incomplete_songs()


def dw_most_changed_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three listeners with the most profile versions, from the warehouse."""
    return _warehouse_metrics(
        spark, data_dir, "dim_listener", with_history=True
    ).most_changed_listeners()


def _source(spark: SparkSession, data_dir: str) -> SourceMetrics:
    return SourceMetrics(Extracts(spark, data_dir), AS_OF)


def _warehouse_metrics(
    spark: SparkSession, data_dir: str, *tables: str, with_history: bool = False
) -> WarehouseMetrics:
    return WarehouseMetrics(
        load_star(spark, data_dir, *tables, with_history=with_history), AS_OF
    )


def _source_report(spark: SparkSession, data_dir: str) -> Snapshot:
    return report.write_source_report(
        spark, data_dir, new_scratch_path(spark, "report"), AS_OF
    )


def _warehouse_report(spark: SparkSession, data_dir: str) -> Snapshot:
    warehouse = load_star(spark, data_dir, *LOADED_TABLES, with_history=True)
    return report.write_warehouse_report(
        spark, warehouse.root, new_scratch_path(spark, "report"), AS_OF
    )
