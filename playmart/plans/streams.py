"""Plans that replay the recorded logs through the streaming jobs, stopping after each micro-batch."""

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.dates import LAST_LOGGED_DAY
from playmart.plans.warehouse import load_star
from playmart.scratch import new_scratch_path
from playmart.sources.extracts import Extracts
from playmart.streaming.activity import AddedThenPlayedStream, SessionsStream
from playmart.streaming.edits import ListenerVersionsStream, PlaylistMirrorStream
from playmart.streaming.job import StreamJob
from playmart.streaming.plays import (
    DailyGenrePlaysStream,
    FactPlaysStream,
    TopSongsStream,
)
from playmart.streaming.replay import replay
from playmart.warehouse.lookups import get_plays_with_source_ids


def stream_load_fact_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the play feed into a loaded warehouse and return the newly inserted plays."""
    inputs = Extracts(spark, data_dir)
    before = load_star(spark, inputs, "fact_play_history")
    job = FactPlaysStream(spark, inputs, before.root)
    replay(job, inputs, new_scratch_path(spark, "landing"))
    after = job.store.snapshot()
    inserted_df = get_plays_with_source_ids(
        after, after.read_unshared("fact_play_history", before)
    )
    return inserted_df.select("listener_id", "song_id", "play_date_key")


def stream_listener_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the profile edits and return each listener's version history."""
    return _replay(spark, data_dir, ListenerVersionsStream)


def stream_playlist_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the playlist edits and return the playlists' contents."""
    return _replay(spark, data_dir, PlaylistMirrorStream)


def stream_daily_genre_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the play feed and return play and distinct listener counts per day and genre."""
    return _replay(spark, data_dir, DailyGenrePlaysStream)


def stream_top_songs_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the play feed and return the top songs for the month ending on the last logged day."""
    return _replay(spark, data_dir, TopSongsStream, as_of=LAST_LOGGED_DAY)


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the play feed and return the listening sessions."""
    return _replay(spark, data_dir, SessionsStream)


def stream_added_then_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream playlist edits and plays, and return when playlist owners first played the songs they added."""
    return _replay(spark, data_dir, AddedThenPlayedStream)


def _replay(
    spark: SparkSession, data_dir: str, job: type[StreamJob], **options: object
) -> DataFrame:
    inputs = Extracts(spark, data_dir)
    return replay(
        job(spark, inputs, new_scratch_path(spark, job.NAME), **options),
        inputs,
        new_scratch_path(spark, "landing"),
    )
