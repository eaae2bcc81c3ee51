"""Plans for the additional dashboard analytics and the models."""

from pyspark.sql import DataFrame, SparkSession

from playmart.insights import charts, listeners, playlists
from playmart.models import accounts, genre, lapse, recommend, segments
from playmart.plans.dates import AS_OF, FIRST_SNAPSHOT, MONTH_BEFORE
from playmart.scratch import new_scratch_path
from playmart.sources.extracts import Extracts
from playmart.sources.store import TableStore
from playmart.warehouse.history import listener_versions

MONTHLY_SNAPSHOTS = 18


def listener_first_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's days from sign-up to first play, and from first play to the next active day."""
    inputs = Extracts(spark, data_dir)
    return listeners.first_plays(inputs["listener"], inputs["play_history"], AS_OF)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly retention rate of each sign-up month cohort."""
    inputs = Extracts(spark, data_dir)
    return listeners.cohort_retention(inputs["listener"], inputs["play_history"], AS_OF)


def listener_completeness_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profiles missing a name or email in each monthly snapshot."""
    inputs = Extracts(spark, data_dir)
    versions = listener_versions(inputs["listener"], inputs["listener_edits"])
    return listeners.completeness_timeline(
        inputs["listener"], versions, FIRST_SNAPSHOT, MONTHLY_SNAPSHOTS
    )


def approx_monthly_play_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of plays per listener in each month."""
    return listeners.monthly_play_quantiles(Extracts(spark, data_dir)["play_history"])


def monthly_play_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a rollup of play, listener and song counts by month, genre and artist."""
    inputs = Extracts(spark, data_dir)
    summary = charts.monthly_rollup(
        inputs["play_history"], inputs["listener"], inputs["song"]
    )
    return TableStore(spark, new_scratch_path(spark, "report")).save(
        "monthly_play_rollup", summary
    )


def monthly_genre_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five songs per genre and month, with their ranks in the previous month."""
    inputs = Extracts(spark, data_dir)
    return charts.genre_charts(inputs["play_history"], inputs["song"])


def play_charts_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all genres, artists and songs by play count, grouping names that differ only in case or trailing spaces."""
    return charts.charts_by_name(Extracts(spark, data_dir))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: songs with at least 0.1% of a month's plays."""
    return charts.heavy_hitter_songs(Extracts(spark, data_dir)["play_history"])


def approx_artist_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's monthly and all-time distinct listener counts."""
    inputs = Extracts(spark, data_dir)
    return charts.estimate_artist_audience(inputs["play_history"], inputs["song"])


def playlist_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many of each playlist's songs its owner has played."""
    inputs = Extracts(spark, data_dir)
    return playlists.owner_engagement(
        inputs["playlist"], inputs["playlist_song"], inputs["play_history"]
    )


def similar_songs_by_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's five most similar songs by playlist co-occurrence."""
    return playlists.similar_songs(Extracts(spark, data_dir)["playlist_song"])


def song_playlist_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score songs by random-walk centrality in the song-playlist graph."""
    return playlists.song_centrality(Extracts(spark, data_dir)["playlist_song"])


def linked_listener_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by shared email addresses."""
    inputs = Extracts(spark, data_dir)
    return accounts.find_linked_accounts(inputs["listener"], inputs["listener_edits"])


def match_duplicate_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that probably belong to the same person."""
    inputs = Extracts(spark, data_dir)
    return accounts.find_duplicate_accounts(
        inputs["listener"], inputs["listener_edits"], inputs["play_history"]
    )


def match_trial_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trial accounts that duplicate a regular account or another trial, along with their matches."""
    inputs = Extracts(spark, data_dir)
    all_listeners = inputs["listener"].union(inputs["trial_listener"])
    plays = inputs["play_history"].union(inputs["trial_plays"])
    account_matches = accounts.find_duplicate_accounts(
        all_listeners, inputs["listener_edits"], plays
    )
    return accounts.filter_trial_duplicates(account_matches, inputs["trial_listener"])


def recommend_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new songs to each listener, holding out the trailing month for evaluation."""
    return recommend.recommend_songs(
        Extracts(spark, data_dir)["play_history"], MONTH_BEFORE
    )


def predict_song_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each song's genre without using its own genre label."""
    inputs = Extracts(spark, data_dir)
    return genre.predict_genres(
        inputs["song"], inputs["playlist_song"], inputs["play_history"]
    )


def predict_listener_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict listener churn (no plays in the trailing month) using only data from before that month."""
    inputs = Extracts(spark, data_dir)
    return lapse.predict_lapse(
        inputs["listener"], inputs["play_history"], MONTH_BEFORE, AS_OF
    )


def listener_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into eight segments by the genres they play."""
    inputs = Extracts(spark, data_dir)
    return segments.segment_listeners(inputs["play_history"], inputs["song"])
