"""Metrics computed from the star schema."""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import to_date_key, to_month_key
from playmart.metrics.base import SHARED_METRICS, Metrics, most_played, sum_plays
from playmart.scratch import in_own_scope
from playmart.sources.table import MONTH_KEY
from playmart.warehouse.lookups import map_amounts_to_source_ids
from playmart.warehouse.schema import UNKNOWN, UNKNOWN_ID


class WarehouseMetrics(Metrics):
    """All seventeen metrics, computed from the warehouse.

    Missing values are stored as 'Unknown' and ranked like any other value. A listener's SCD Type 2 versions
    count as one listener, under the current name. Dates come from the fact table's date and month keys:
    the date dimension covers all of them, so joining it is unnecessary.
    """

    NAMES = (*SHARED_METRICS, "most_changed_listeners")

    @in_own_scope
    def top_fans(self, artists: int = 5, k: int = 3) -> DataFrame:
        """Return the listeners with the most plays of the top artists, breaking ties by id."""
        return most_played(
            self._fans(self._songs("source_artist_id AS artist_id"), artists),
            k,
            "listener_id",
        )

    def lapsed_genres(self) -> DataFrame:
        """Return genre names played in the six months before the trailing month but not since."""
        genres = self._genre_recency(self._song_genres().dropna(), "genre_name")
        return genres.where("NOT is_recent").select("genre_name").orderBy("genre_name")

    def top_genre_timeline(self, k: int = 5) -> DataFrame:
        """Return monthly plays of the most played genre names, breaking ties by name."""
        return self._timeline(
            self._top_genre_months(self._song_genres(), "genre_name", k), "genre_name"
        )

    def play_to_playlist_ratio(self, k: int = 3) -> DataFrame:
        """Return the top songs by play-to-playlist ratio, excluding unplayed songs."""
        playlist_songs = self.tables["fact_playlist_song"].selectExpr(
            "song_key AS song"
        )
        titles = self._songs("song_name", "source_artist_id").join(
            self.tables["dim_artist"], "source_artist_id"
        )
        return self._ratio_chart(
            playlist_songs,
            self._alike(titles, "song_name", "artist_name"),
            keep_unplayed=False,
            k=k,
        )

    def incomplete_listeners(self) -> DataFrame:
        """Return listeners whose current name or email is 'Unknown', with that version's effective date."""
        listeners = self._incomplete("listener", "listener_name", "email").where(
            "is_current"
        )
        return listeners.select(
            "listener_key", "listener_id", "listener_name", "email", "from_dt"
        )

    def incomplete_playlists(self) -> DataFrame:
        """Return playlists whose name, or whose owner's current name, is 'Unknown'."""
        playlists = self._incomplete("playlist", "playlist_name", "listener_name")
        renamed_df = playlists.withColumnRenamed("source_listener_id", "listener_id")
        return renamed_df.select(
            "playlist_id", "playlist_name", "listener_id", "listener_name"
        )

    def incomplete_songs(self) -> DataFrame:
        """Return songs whose name, artist or genre is 'Unknown'."""
        name_cols = ("song_name", "artist_name", "genre_name")
        return self._incomplete("song", *name_cols).select("song_id", *name_cols)

    def most_changed_listeners(self, k: int = 3) -> DataFrame:
        """Return the listeners with the most versions. ``change_count`` is 1 if the name and email never changed."""
        version_counts = (
            self._members("listener")
            .groupBy("listener_id")
            .agg(F.expr("count(*) AS change_count"))
        )
        return (
            version_counts.join(self._account_names(), "listener_id")
            .selectExpr(
                "listener_id AS source_listener_id", "listener_name", "change_count"
            )
            .orderBy(F.desc("change_count"), "listener_name", "source_listener_id")
            .limit(k)
        )

    @cached_property
    def _plays(self) -> DataFrame:
        return self.tables["fact_play_history"].selectExpr(
            "listener_key AS listener",
            "song_key AS song",
            "play_date_key AS day",
            MONTH_KEY,
            "1L AS play_count",
        )

    def _since(self, start_date: date) -> Column:
        month_filter = f"{MONTH_KEY} >= {to_month_key(start_date)}"
        return F.expr(
            month_filter
            if start_date.day == 1
            else f"{month_filter} AND day >= {to_date_key(start_date)}"
        )

    def _members(self, entity: str) -> DataFrame:
        known_members = self.tables[f"dim_{entity}"].where(
            f"{entity}_key != {UNKNOWN_ID}"
        )
        return known_members.withColumnRenamed(f"source_{entity}_id", f"{entity}_id")

    def _incomplete(self, entity: str, *text_cols: str) -> DataFrame:
        return (
            self._members(entity)
            .where(f"'{UNKNOWN}' IN ({', '.join(text_cols)})")
            .orderBy(f"{entity}_id")
        )

    def _songs(self, *columns: str) -> DataFrame:
        return self.tables["dim_song"].selectExpr("song_key AS song", *columns)

    def _song_genres(self) -> DataFrame:
        return self._alike(self._songs("genre_name"), "genre_name")

    def _song_titles(self) -> DataFrame:
        return self._alike(
            self._songs("song_name", "artist_name"), "song_name", "artist_name"
        )

    def _with_song_id(self, totals: DataFrame) -> DataFrame:
        return totals.join(self._songs("source_song_id AS song_id"), "song")

    def _per_genre_name(self, totals: DataFrame) -> DataFrame:
        return sum_plays(totals.join(self._song_genres(), "song"), "genre_name")

    def _sign_ups(self) -> DataFrame:
        return self.tables["dim_listener"].selectExpr(
            "listener_key AS listener", "created_date"
        )

    def _with_account(self, plays: DataFrame) -> DataFrame:
        return map_amounts_to_source_ids(
            self.tables,
            plays.withColumnRenamed("listener", "listener_key"),
            "listener",
            "play_count",
        )

    def _per_account(self, counts: DataFrame) -> DataFrame:
        listener_lookup = self._members("listener").selectExpr(
            "listener_key AS listener", "listener_id"
        )
        sum_exprs = (
            F.expr(f"sum({column}) AS {column}")
            for column in counts.drop("listener").columns
        )
        return (
            counts.join(listener_lookup, "listener")
            .groupBy("listener_id")
            .agg(*sum_exprs)
        )

    def _account_names(self) -> DataFrame:
        return (
            self._members("listener")
            .where("is_current")
            .select("listener_id", "listener_name")
        )
