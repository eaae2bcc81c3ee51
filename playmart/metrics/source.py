"""Metrics computed from the normalized source tables."""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import to_month_key, month_key
from playmart.metrics.base import Metrics, most_played, sum_plays
from playmart.operators.collation import EXACT
from playmart.scratch import in_own_scope
from playmart.sources.store import Snapshot
from playmart.sources.table import MONTH_KEY


class SourceMetrics(Metrics):
    """The sixteen metrics that do not require dimension history.

    Only nulls are treated as missing. Songs without an artist or genre are excluded from rankings that
    include that attribute.
    """

    @in_own_scope
    def top_fans(self, artists: int = 5, k: int = 3) -> DataFrame:
        """Return the listeners with the most plays of the top artists, breaking ties by name, then id."""
        return most_played(
            self._fans(self._songs("artist_id"), artists),
            k,
            "listener_name",
            "listener_id",
        )

    def lapsed_genres(self) -> DataFrame:
        """Return genres played in the six months before the trailing month but not since.

        The result is empty if a song with a null genre was played recently: it could belong to any genre,
        so none is known to have lapsed.
        """
        genres = self._genre_recency(self._songs("genre_id"), "genre_id")
        recent_null_count = genres.selectExpr(
            "count_if(genre_id IS NULL AND is_recent)"
        ).scalar()
        lapsed = genres.where(~F.col("is_recent") & (recent_null_count == 0))
        genre_names = (
            self._genres().join(lapsed, "genre_id", "left_semi").select("genre_name")
        )
        return genre_names.distinct().orderBy("genre_name")

    def top_genre_timeline(self, k: int = 5) -> DataFrame:
        """Return monthly plays of the most played genres, breaking ties by id. A null genre can count toward ``k``."""
        monthly_counts = self._top_genre_months(self._songs("genre_id"), "genre_id", k)
        return self._timeline(
            monthly_counts.join(self._genres(), "genre_id"), "genre_name"
        )

    def play_to_playlist_ratio(self, k: int = 3) -> DataFrame:
        """Return the top songs by play-to-playlist ratio. Unplayed songs sort last, with a null play count and ratio."""
        playlist_songs = self.tables["playlist_song"].selectExpr("song_id AS song")
        return self._ratio_chart(
            playlist_songs, self._song_titles(), keep_unplayed=True, k=k
        )

    def incomplete_listeners(self) -> DataFrame:
        """Return listeners whose name or email is null."""
        return (
            self.tables["listener"]
            .where("listener_name IS NULL OR email IS NULL")
            .orderBy("listener_id")
        )

    def incomplete_playlists(self) -> DataFrame:
        """Return playlists without a name, or whose owner is missing or has no name."""
        return (
            self.tables["playlist"]
            .join(self._account_names(), "listener_id", "left")
            .where("playlist_name IS NULL OR listener_name IS NULL")
            .select("playlist_id", "playlist_name", "listener_id", "listener_name")
            .orderBy("playlist_id")
        )

    def incomplete_songs(self) -> DataFrame:
        """Return songs whose name, artist id or genre id is null."""
        return (
            self.tables["song"]
            .where("song_name IS NULL OR artist_id IS NULL OR genre_id IS NULL")
            .join(self.tables["artist"], "artist_id", "left")
            .join(self.tables["genre"], "genre_id", "left")
            .select("song_id", "song_name", "artist_name", "genre_name")
            .orderBy("song_id")
        )

    @cached_property
    def _plays(self) -> DataFrame:
        if isinstance(self.tables, Snapshot):
            plays = self.tables.with_month_key("play_history")
        else:
            plays = self.tables["play_history"].withColumn(
                MONTH_KEY, month_key("play_date")
            )
        return plays.selectExpr(
            "listener_id AS listener",
            "song_id AS song",
            "play_date AS day",
            MONTH_KEY,
            "1L AS play_count",
        )

    def _since(self, start_date: date) -> Column:
        day_filter = F.expr(f"day >= DATE '{start_date}'")
        month_filter = F.col(MONTH_KEY) >= to_month_key(start_date)
        if not isinstance(self.tables, Snapshot):
            return day_filter
        return month_filter if start_date.day == 1 else month_filter & day_filter

    def _songs(self, *columns: str) -> DataFrame:
        return self.tables["song"].selectExpr("song_id AS song", *columns)

    def _genres(self) -> DataFrame:
        return self._alike(self.tables["genre"], "genre_name")

    def _song_titles(self) -> DataFrame:
        titles = self._songs("song_name", "artist_id").join(
            self.tables["artist"], "artist_id"
        )
        return self._alike(titles, "song_name", "artist_name")

    def _titles_of_few(self, small_df: DataFrame) -> DataFrame:
        if self.collation != EXACT:
            return super()._titles_of_few(small_df)
        songs = self._songs("song_name", "artist_id").join(
            F.broadcast(small_df), "song"
        )
        return self.tables["artist"].join(F.broadcast(songs), "artist_id")

    def _with_song_id(self, totals: DataFrame) -> DataFrame:
        return totals.selectExpr("*", "song AS song_id")

    def _per_genre_name(self, totals: DataFrame) -> DataFrame:
        genre_totals = sum_plays(
            totals.join(self._songs("genre_id"), "song"), "genre_id"
        )
        return sum_plays(genre_totals.join(self._genres(), "genre_id"), "genre_name")

    def _sign_ups(self) -> DataFrame:
        return self.tables["listener"].selectExpr(
            "listener_id AS listener", "created_date"
        )

    def _with_account(self, plays: DataFrame) -> DataFrame:
        return plays.withColumnRenamed("listener", "listener_id")

    def _per_account(self, counts: DataFrame) -> DataFrame:
        return counts.withColumnRenamed("listener", "listener_id")

    def _account_names(self) -> DataFrame:
        return self.tables["listener"].select("listener_id", "listener_name")
