"""Metric logic shared by the source and warehouse models."""

from abc import ABC, abstractmethod
from datetime import date
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.functions.dates import month_label, subtract_months
from playmart.operators.collation import EXACT, canonicalize_spelling
from playmart.operators.relational import broadcast_if_small, id_block, id_bitmask
from playmart.scratch import in_own_scope, materialize
from playmart.sources.table import MONTH_KEY, Tables

SHARED_METRICS = (
    "avg_monthly_plays",
    "top_songs",
    "new_listener_plays",
    "top_genres",
    "top_fans",
    "top_songs_last_month",
    "top_genres_last_quarter",
    "lapsed_genres",
    "monthly_plays",
    "top_song_timeline",
    "top_genre_timeline",
    "listener_growth",
    "play_to_playlist_ratio",
    "incomplete_listeners",
    "incomplete_playlists",
    "incomplete_songs",
)


def sum_plays(plays: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Sum ``play_count`` per group."""
    return plays.groupBy(*group_cols).agg(F.expr("sum(play_count) AS play_count"))


def most_played(totals: DataFrame, k: int, *tie_breakers: str) -> DataFrame:
    """Return the top ``k`` rows by ``play_count``. Ties at the cutoff do not add extra rows."""
    return totals.orderBy(F.desc("play_count"), *tie_breakers).limit(k)


def filter_to_most_played(
    df: DataFrame, plays: DataFrame, join_key: str, k: int
) -> DataFrame:
    """Filter ``df`` to the ``k`` most played values of ``join_key``. A null key counts toward ``k``."""
    return df.join(
        F.broadcast(most_played(sum_plays(plays, join_key), k, join_key)),
        join_key,
        "left_semi",
    )


class Metrics(ABC):
    """Base class for a data model's business metrics as of a given date. Each metric method returns a DataFrame.

    Plays are always pre-aggregated by song or listener before a shuffle join, so popular songs and heavy
    listeners do not cause skew. Trailing periods have no upper bound. Names that are equal under
    ``collation`` are grouped under their first spelling. Names sort by code point, nulls first.
    """

    NAMES: ClassVar[tuple[str, ...]] = SHARED_METRICS

    def __init__(
        self, tables: Tables, as_of: date | None = None, collation: str = EXACT
    ) -> None:
        self.tables = tables
        self.collation = collation
        self.as_of = as_of or date.today()
        self._month_ago = subtract_months(self.as_of, 1)
        self._quarter_ago = subtract_months(self.as_of, 3)
        self._lapse_horizon = subtract_months(self.as_of, 7)
        self._year_ago = subtract_months(self.as_of, 12)

    def compute(self, name: str) -> DataFrame:
        """Compute the named metric with its default limits."""
        if name not in self.NAMES:
            raise ValueError(
                f"unknown metric {name!r}; choose from {', '.join(self.NAMES)}"
            )
        return getattr(self, name)()

    def share_scans(self) -> None:
        """Materialize play counts by song and by listener for reuse by all subsequent metrics.

        Days are grouped into ranges that are split at month and trailing-period boundaries. Each range is
        represented by its earliest day, which keeps every date filter exact.
        """

        def pre_aggregate(key_col: str, *period_starts: date) -> DataFrame:
            grouped = self._plays.groupBy(
                key_col, MONTH_KEY, *map(self._since, period_starts)
            )
            totals = grouped.agg(
                F.expr("min(day) AS day"), F.expr("sum(play_count) AS play_count")
            )
            return materialize(totals.select(key_col, MONTH_KEY, "day", "play_count"))

        self._by_song, self._by_listener = run_concurrently(
            self._plays.sparkSession,
            lambda: pre_aggregate(
                "song", self._month_ago, self._quarter_ago, self._lapse_horizon
            ),
            lambda: pre_aggregate("listener"),
        )
        self._song_months, self._song_totals = self._by_song, materialize(
            sum_plays(self._by_song, "song")
        )

    def avg_monthly_plays(self) -> DataFrame:
        """Return mean plays per listener and calendar month, counting only each listener's active months."""
        plays = self._with_account(
            self._by_listener.select("listener", MONTH_KEY, "play_count")
        )
        block_counts = plays.groupBy(MONTH_KEY, id_block("listener_id")).agg(
            F.expr("sum(play_count) AS play_count"),
            # Null listener ids set no bit in the bitmask, so count them as one listener per month.
            F.coalesce(F.bit_count(id_bitmask("listener_id")), F.lit(1)).alias(
                "listener_count"
            ),
        )
        return block_counts.selectExpr(
            "sum(play_count) / sum(listener_count) AS avg_songs_per_listener_per_month"
        )

    def top_songs(self, k: int = 5) -> DataFrame:
        """Return the most played songs of all time, grouped by song name and artist name."""
        return self._song_chart(self._song_totals, k).select(
            "artist_name", "song_name", "play_count"
        )

    def new_listener_plays(self) -> DataFrame:
        """Return the total plays by listeners who signed up in the trailing year."""
        new_listeners = self._sign_ups().where(F.col("created_date") >= self._year_ago)
        plays = sum_plays(self._by_listener, "listener").join(
            new_listeners, "listener", "left_semi"
        )
        return plays.selectExpr("coalesce(sum(play_count), 0) AS total_songs_played")

    def top_genres(self, k: int = 3) -> DataFrame:
        """Return the most played genres of all time."""
        return self._genre_chart(self._song_totals, k)

    @abstractmethod
    def top_fans(self, artists: int = 5, k: int = 3) -> DataFrame:
        """Return the listeners with the most plays of the top artists."""

    def top_songs_last_month(self, k: int = 5) -> DataFrame:
        """Return the most played songs of the trailing month."""
        return self._song_chart(self._by_song.where(self._since(self._month_ago)), k)

    def top_genres_last_quarter(self, k: int = 3) -> DataFrame:
        """Return the most played genres of the trailing three months."""
        return self._genre_chart(self._by_song.where(self._since(self._quarter_ago)), k)

    @abstractmethod
    def lapsed_genres(self) -> DataFrame:
        """Return genres played in the six months before the trailing month but not since."""

    def monthly_plays(self) -> DataFrame:
        """Return plays per calendar month, omitting months without plays."""
        return self._timeline(self._by_listener)

    def top_song_timeline(self, k: int = 5) -> DataFrame:
        """Return monthly plays of the most played songs of all time, breaking ties by lowest song id."""
        top_songs = most_played(self._with_song_id(self._song_totals), k, "song_id")
        monthly_counts = sum_plays(
            self._by_song.join(F.broadcast(top_songs), "song", "left_semi"),
            "song",
            MONTH_KEY,
        )
        # At most k rows per calendar month, so the name lookup can broadcast them instead of shuffling the catalog.
        return self._timeline(
            self._titles_of_few(monthly_counts), "song_name", "artist_name"
        )

    @abstractmethod
    def top_genre_timeline(self, k: int = 5) -> DataFrame:
        """Return monthly plays of the most played genres of all time."""

    def listener_growth(self, k: int = 3) -> DataFrame:
        """Return the listeners with the largest month-over-month increase in plays.

        ``count1`` is the last full calendar month's plays, which must be at least one.
        ``count2`` is the preceding month's plays.
        """
        this_month, last_month, month_before = (
            subtract_months(self.as_of.replace(day=1), n) for n in range(3)
        )
        plays = self._by_listener.where(
            self._since(month_before) & ~self._since(this_month)
        )
        in_last_month = self._since(last_month)
        counts = plays.groupBy("listener").agg(
            F.sum(F.when(in_last_month, 0).otherwise(F.col("play_count"))).alias(
                "count2"
            ),
            F.sum(F.when(in_last_month, F.col("play_count")).otherwise(0)).alias(
                "count1"
            ),
        )
        return (
            self._per_account(counts)
            .where("count1 > 0")
            .join(self._account_names(), "listener_id")
            .selectExpr(
                "listener_id",
                "listener_name",
                "count2",
                "count1",
                "count1 - count2 AS increase",
            )
            .orderBy(F.desc("increase"), "listener_name", "listener_id")
            .limit(k)
        )

    @abstractmethod
    def play_to_playlist_ratio(self, k: int = 3) -> DataFrame:
        """Return the songs with the highest ratio of plays to playlists containing them."""

    @abstractmethod
    def incomplete_listeners(self) -> DataFrame:
        """Return listeners missing a name or an email."""

    @abstractmethod
    def incomplete_playlists(self) -> DataFrame:
        """Return playlists missing a name or an owner name."""

    @abstractmethod
    def incomplete_songs(self) -> DataFrame:
        """Return songs missing a name, an artist or a genre."""

    @property
    @abstractmethod
    def _plays(self) -> DataFrame:
        """All plays as ``listener``, ``song``, ``day``, ``month_key`` and ``play_count``, using model-specific keys."""

    @abstractmethod
    def _since(self, start_date: date) -> Column:
        """Return a predicate for plays on or after ``start_date`` that can be pushed down to the scan."""

    @abstractmethod
    def _song_titles(self) -> DataFrame:
        """Return a lookup from ``song`` to ``song_name`` and ``artist_name``."""

    @abstractmethod
    def _with_song_id(self, totals: DataFrame) -> DataFrame:
        """Add ``song_id`` to rows keyed by ``song``."""

    @abstractmethod
    def _per_genre_name(self, totals: DataFrame) -> DataFrame:
        """Aggregate play counts from ``song`` to ``genre_name``."""

    @abstractmethod
    def _sign_ups(self) -> DataFrame:
        """Return a lookup from ``listener`` to ``created_date``."""

    @abstractmethod
    def _with_account(self, plays: DataFrame) -> DataFrame:
        """Replace ``listener`` with ``listener_id``. Rows that differ only in ``play_count`` may be summed."""

    @abstractmethod
    def _per_account(self, counts: DataFrame) -> DataFrame:
        """Aggregate counts from ``listener`` to ``listener_id``."""

    @abstractmethod
    def _account_names(self) -> DataFrame:
        """Return a lookup from ``listener_id`` to the current ``listener_name``."""

    @cached_property
    def _by_song(self) -> DataFrame:
        return self._plays

    @cached_property
    def _song_totals(self) -> DataFrame:
        return sum_plays(self._by_song, "song")

    @cached_property
    def _song_months(self) -> DataFrame:
        """Play counts aggregated to at most a few rows per song and month."""
        return sum_plays(self._by_song, "song", MONTH_KEY)

    @cached_property
    def _by_listener(self) -> DataFrame:
        return self._plays

    def _alike(self, df: DataFrame, *name_cols: str) -> DataFrame:
        return canonicalize_spelling(df, name_cols, self.collation)

    def _titles_of_few(self, small_df: DataFrame) -> DataFrame:
        """Add ``song_name`` and ``artist_name`` by joining on ``song``. The input must be small enough to broadcast."""
        return self._song_titles().join(F.broadcast(small_df), "song")

    def _song_chart(self, plays: DataFrame, k: int) -> DataFrame:
        totals_with_titles = sum_plays(plays, "song").join(self._song_titles(), "song")
        return most_played(
            sum_plays(totals_with_titles, "song_name", "artist_name"),
            k,
            "song_name",
            "artist_name",
        )

    def _genre_chart(self, plays: DataFrame, k: int) -> DataFrame:
        return most_played(
            self._per_genre_name(sum_plays(plays, "song")), k, "genre_name"
        )

    def _fans(self, song_artists: DataFrame, artists: int) -> DataFrame:
        """Return each listener's plays of the top artists, given a ``song`` to ``artist_id`` lookup."""
        song_totals = self._song_totals.join(song_artists, "song")
        songs = materialize(
            filter_to_most_played(
                song_artists, song_totals, "artist_id", artists
            ).select("song")
        )
        # Broadcast based on the row count to avoid shuffling plays, regardless of Spark's auto-broadcast threshold.
        songs = broadcast_if_small(songs, songs.count())
        counts = self._per_account(
            sum_plays(self._plays.join(songs, "song", "left_semi"), "listener")
        )
        return counts.join(self._account_names(), "listener_id").select(
            "listener_id", "listener_name", "play_count"
        )

    def _genre_recency(self, song_genres: DataFrame, genre_col: str) -> DataFrame:
        """Return genres played in the lapse lookback window, with ``is_recent`` set if played in the trailing month."""
        plays = self._by_song.where(self._since(self._lapse_horizon))
        songs = plays.groupBy("song").agg(
            F.max(self._since(self._month_ago)).alias("is_recent")
        )
        return (
            songs.join(song_genres, "song")
            .groupBy(genre_col)
            .agg(F.expr("max(is_recent) AS is_recent"))
        )

    @in_own_scope
    def _top_genre_months(
        self, song_genres: DataFrame, genre_col: str, k: int
    ) -> DataFrame:
        """Return plays per ``genre_col`` and month for the ``k`` most played genres."""
        monthly_counts = materialize(
            sum_plays(self._song_months.join(song_genres, "song"), genre_col, MONTH_KEY)
        )
        return filter_to_most_played(monthly_counts, monthly_counts, genre_col, k)

    def _timeline(self, plays: DataFrame, *series_cols: str) -> DataFrame:
        monthly_counts = sum_plays(plays, *series_cols, MONTH_KEY).orderBy(
            *series_cols, MONTH_KEY
        )
        return monthly_counts.select(
            *series_cols, month_label(MONTH_KEY).alias("month"), "play_count"
        )

    def _ratio_chart(
        self, playlist_songs: DataFrame, titles: DataFrame, keep_unplayed: bool, k: int
    ) -> DataFrame:
        playlist_counts = playlist_songs.groupBy("song").agg(
            F.expr("count(*) AS playlist_count")
        )
        counts = playlist_counts.join(
            self._song_totals, "song", "left" if keep_unplayed else "inner"
        )
        return (
            counts.join(titles, "song")
            .select("artist_name", "song_name", "playlist_count", "play_count")
            .distinct()
            .selectExpr("*", "play_count / playlist_count AS ratio")
            .orderBy(F.desc("ratio"), "song_name", "artist_name", "playlist_count")
            .limit(k)
        )
