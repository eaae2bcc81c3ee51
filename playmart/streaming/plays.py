"""Streaming jobs over plays. Redelivered events and same-day repeat plays are deduplicated."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.functions.dates import to_month_key, subtract_months
from playmart.ingest.play_feed import FEED_QUARANTINE, deduplicate_plays
from playmart.metrics.base import most_played, sum_plays
from playmart.operators.relational import anti_join_stored, skew_join, union_all
from playmart.operators.skipping import collect_day_keys, semi_join_batch
from playmart.scratch import materialize
from playmart.sources.model import PLAY_KEY_COLUMNS, PLAY_FEED, PLAY_HISTORY
from playmart.sources.store import Transaction, Snapshot, month_partitions
from playmart.sources.table import Table, Tables
from playmart.streaming.job import StreamJob
from playmart.warehouse.feed import load_events
from playmart.warehouse.schema import FACT_PLAY_HISTORY, UNKNOWN


def with_genre_name(plays: DataFrame, songs: DataFrame, genres: DataFrame) -> DataFrame:
    """Add ``genre_name`` to each play, defaulting to 'Unknown'. Uses a skew join because popular songs are hot keys."""
    song_genres = skew_join(songs, genres, "genre_id").select("song_id", "genre_name")
    return skew_join(plays, song_genres, "song_id", "left").fillna(UNKNOWN)


class FactPlaysStream(StreamJob):
    """Appends each valid play exactly once to the fact table of the already loaded warehouse at ``root``.

    Events that can't be loaded are quarantined as 'missing', 'orphan' or 'out_of_range', until
    ``warehouse.feed.retry_fact_quarantine`` can load them.
    """

    NAME = "fact_plays"
    INPUTS = (PLAY_FEED,)

    def _prepare(self, txn: Transaction, source: Tables) -> None:
        txn.ensure(FEED_QUARANTINE, FACT_PLAY_HISTORY)

    def _apply(self, txn: Transaction, batch: DataFrame, source: Tables) -> None:
        load_events(txn, batch, txn.append)

    def _result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot[FACT_PLAY_HISTORY.name]


class DailyGenrePlaysStream(StreamJob):
    """Incrementally maintains exact play and distinct listener counts per day and genre."""

    NAME = "daily_genre_plays"
    INPUTS = (PLAY_FEED,)

    _PLAYS = Table(
        "genre_plays",
        {**PLAY_HISTORY.columns, "genre_name": "string"},
        dated_by="play_date",
    )
    _COUNTS = Table(
        NAME,
        {
            "play_date": "date",
            "genre_name": "string",
            "play_count": "bigint",
            "listener_count": "bigint",
        },
    )

    def _prepare(self, txn: Transaction, source: Tables) -> None:
        txn.ensure(self._PLAYS, self._COUNTS)

    def _apply(self, txn: Transaction, batch: DataFrame, source: Tables) -> None:
        songs, day_keys = run_concurrently(
            self.spark,
            lambda: semi_join_batch(source["song"], batch, "song_id"),
            lambda: collect_day_keys(batch, "played_at"),
        )
        stored_plays = txn.read_days(self._PLAYS.name, day_keys)
        new_plays = materialize(
            with_genre_name(
                anti_join_stored(
                    deduplicate_plays(batch), stored_plays, PLAY_KEY_COLUMNS
                ),
                songs,
                source["genre"],
            )
        )

        group_columns = ["play_date", "genre_name"]
        new_listeners = anti_join_stored(
            new_plays.select(*group_columns, "listener_id").distinct(),
            stored_plays,
            ["listener_id", *group_columns],
        )
        partial_counts = union_all(
            [
                txn[self._COUNTS.name],
                new_plays.selectExpr(*group_columns, "1L AS play_count"),
                new_listeners.selectExpr(*group_columns, "1L AS listener_count"),
            ]
        )
        counts = partial_counts.groupBy(*group_columns).agg(
            *(F.sum(name).alias(name) for name in ("play_count", "listener_count"))
        )
        run_concurrently(
            self.spark,
            lambda: txn.append(self._PLAYS.name, new_plays),
            lambda: txn.replace(self._COUNTS.name, counts),
        )


class TopSongsStream(StreamJob):
    """Maintains the top ``k`` songs by play count over a trailing one-month window, seeded from ``play_history``.

    Without ``as_of``, the window is relative to each batch's processing date. While the window is unchanged, counts
    only increase, so a batch ranks only its own titles against the current top ``k``. When the window advances, the
    ranking is fully recomputed with the current song and artist names, and expired month partitions are dropped.
    """

    NAME = "top_songs_last_month"
    INPUTS = (PLAY_FEED,)

    _PLAYS = Table("charted_plays", PLAY_HISTORY.columns, dated_by="play_date")
    _TITLE = {"song_name": "string", "artist_name": "string"}
    _TALLIES = Table(
        "title_tallies",
        {"title": "bigint", **_TITLE, "play_count": "bigint"},
        bucketed_by=("title",),
    )
    _COUNTED_FOR = f"{NAME}.counted_for"

    def __init__(
        self,
        spark: SparkSession,
        source: str | Tables,
        root: str,
        as_of: date | None = None,
        k: int = 5,
    ) -> None:
        super().__init__(spark, source, root)
        self._as_of = as_of
        self._k = k

    def _prepare(self, txn: Transaction, source: Tables) -> None:
        window_start = self._first_day()
        txn.ensure(self._PLAYS)
        txn.append(
            self._PLAYS.name,
            source["play_history"].where(F.col("play_date") >= window_start).distinct(),
        )
        self._count_anew(txn, source, window_start)

    def _apply(self, txn: Transaction, batch: DataFrame, source: Tables) -> None:
        window_start = self._first_day()
        plays = deduplicate_plays(batch).where(F.col("play_date") >= window_start)
        plays = materialize(
            anti_join_stored(
                plays,
                txn.read_days(self._PLAYS.name, collect_day_keys(plays, "play_date")),
                PLAY_KEY_COLUMNS,
            )
        )
        if txn.marks.get(self._COUNTED_FOR) == self._chart_name(window_start):
            run_concurrently(
                self.spark,
                lambda: txn.append(self._PLAYS.name, plays),
                lambda: self._count_on(txn, source, plays),
            )
        else:
            txn.append(self._PLAYS.name, plays)
            self._count_anew(txn, source, window_start)

    def _first_day(self) -> date:
        return subtract_months(self._as_of or date.today(), 1)

    def _chart_name(self, window_start: date) -> str:
        return f"top {self._k} since {window_start}"

    def _count_anew(self, txn: Transaction, source: Tables, window_start: date) -> None:
        name = self._PLAYS.name
        expired_months = {
            month for month in txn.months(name) if month < to_month_key(window_start)
        }
        txn.drop_partitions(name, month_partitions(expired_months))
        plays = txn[name].where(F.col("play_date") >= window_start)
        txn.create(self._TALLIES)
        txn.append(
            self._TALLIES.name, self._tallies(plays, source["song"], source["artist"])
        )
        txn.save(
            self.NAME,
            most_played(
                sum_plays(txn[self._TALLIES.name], *self._TITLE), self._k, *self._TITLE
            ),
        )
        txn.marks[self._COUNTED_FOR] = self._chart_name(window_start)

    def _count_on(self, txn: Transaction, source: Tables, plays: DataFrame) -> None:
        songs = materialize(semi_join_batch(source["song"], plays, "song_id"))
        deltas = materialize(
            self._tallies(
                plays, songs, semi_join_batch(source["artist"], songs, "artist_id")
            )
        )
        txn.append(self._TALLIES.name, deltas)
        updated_counts = sum_plays(
            semi_join_batch(txn.read_near(self._TALLIES.name, deltas), deltas, "title"),
            *self._TITLE,
        )
        candidates = union_all([updated_counts, txn[self.NAME]]).groupBy(*self._TITLE)
        totals = candidates.agg(F.expr("max(play_count) AS play_count"))
        txn.save(self.NAME, most_played(totals, self._k, *self._TITLE))

    def _tallies(
        self, plays: DataFrame, songs: DataFrame, artists: DataFrame
    ) -> DataFrame:
        counts = plays.groupBy("song_id").agg(F.expr("count(*) AS play_count"))
        enriched_counts = skew_join(counts.join(songs, "song_id"), artists, "artist_id")
        return sum_plays(enriched_counts, *self._TITLE).withColumn(
            "title", F.xxhash64(*self._TITLE)
        )
