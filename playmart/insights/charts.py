"""Monthly charts and summary tables of play activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.dates import month_key, month_label
from playmart.metrics.base import sum_plays
from playmart.operators.collation import IGNORE_CASE, group_by_collation
from playmart.operators.relational import skew_join, top_per_group, union_all
from playmart.scratch import in_own_scope, materialize
from playmart.sources.table import MONTH_KEY, Tables
from playmart.warehouse.calendar import is_loadable
from playmart.warehouse.schema import UNKNOWN_ID

_GRAINS = {
    "artist": (MONTH_KEY, "genre_id", "artist_id"),
    "genre": (MONTH_KEY, "genre_id"),
    "month": (MONTH_KEY,),
    "total": (),
}


def monthly_rollup(
    play_history: DataFrame, listener: DataFrame, song: DataFrame
) -> DataFrame:
    """Count loadable plays and their exact distinct listeners and songs by month, genre and artist, with subtotals.

    Each grain's distinct values are derived from the next finer grain. A rollup with two distinct
    counts would instead shuffle twelve copies of every play.
    """
    # Sort-merge joins would buffer all plays for a hot listener or song key in one task's memory.
    plays = play_history.where(is_loadable("play_date"))
    plays = skew_join(plays, listener.hint("shuffle_hash"), "listener_id", "left_semi")
    plays = skew_join(plays, _song_groups(song).hint("shuffle_hash"), "song_id")
    facts = plays.withColumns({MONTH_KEY: month_key("play_date"), "plays": F.lit(1)})
    aggregates = []
    for entity in ("listener", "song"):
        entity_plays = facts
        for grain, columns in _GRAINS.items():
            entity_plays = entity_plays.groupBy(*columns, f"{entity}_id").agg(
                F.expr("sum(plays) AS plays")
            )
            counts = (
                F.expr("sum(plays) AS play_count"),
                F.expr(f"count(*) AS {entity}_count"),
            )
            aggregates.append(
                entity_plays.groupBy(*columns)
                .agg(*counts)
                .withColumn("grain", F.lit(grain))
            )
    measures = ("play_count", "listener_count", "song_count")
    return (
        union_all(aggregates)
        .groupBy("grain", *_GRAINS["artist"])
        .agg(*(F.expr(f"coalesce(max({name}), 0) AS {name}") for name in measures))
        .select(
            "grain",
            _month_label_or_default(None).alias("month"),
            "genre_id",
            "artist_id",
            *measures,
        )
    )


@in_own_scope
def charts_by_name(source: Tables, collation: str = IGNORE_CASE) -> DataFrame:
    """Rank all genres, artists and songs by play count, grouping names that are equal under ``collation``.

    There is one row per name (per artist and song name for songs), shown in its first spelling that has plays.
    ``spellings`` counts the grouped variants. Ties share a ``place``. A song with an unknown genre or artist is
    excluded from the charts that require one.
    """
    plays = sum_plays(
        source["play_history"].selectExpr("song_id", "1L AS play_count"), "song_id"
    )
    songs = materialize(plays.join(source["song"], "song_id"))

    def build_chart(chart_name: str, parent: str, *song_columns: str) -> DataFrame:
        names = [f"{parent}_name", *song_columns]
        parent_id = f"{parent}_id"
        variants = sum_plays(
            skew_join(
                sum_plays(songs, parent_id, *song_columns), source[parent], parent_id
            ),
            *names,
        )
        totals = (
            F.expr("sum(play_count) AS play_count"),
            F.expr("count(*) AS spellings"),
        )
        return group_by_collation(variants, names, collation, *totals).withColumn(
            "chart", F.lit(chart_name)
        )

    entries = union_all(
        [
            build_chart("genre", "genre"),
            build_chart("artist", "artist"),
            build_chart("song", "artist", "song_name"),
        ]
    )
    ranked = _with_rank(materialize(entries))
    return ranked.select(
        "chart",
        "genre_name",
        "artist_name",
        "song_name",
        "play_count",
        "spellings",
        "place",
    )


def _with_rank(entries: DataFrame) -> DataFrame:
    """Add ``place`` by ranking each chart's distinct counts, not its entries: n plays yield fewer than sqrt(2n)."""
    ties = entries.groupBy("play_count", "chart").count()
    offset = F.sum("count").over(
        Window.partitionBy("chart").orderBy(F.desc("play_count"))
    ) - F.col("count")
    return skew_join(
        entries,
        ties.select("play_count", "chart", (offset + 1).alias("place")),
        ["play_count", "chart"],
    )


@in_own_scope
def genre_charts(play_history: DataFrame, song: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` songs per genre and month, with each song's rank in the previous month.

    The previous rank may be far outside the top ``k``. It is computed by counting higher-ranked songs,
    which avoids sorting a genre's full chart.
    """
    counts = materialize(
        _song_months(play_history).join(_song_groups(song).drop("artist_id"), "song_id")
    )
    chart_key = [MONTH_KEY, "genre_id"]
    chart = top_per_group(counts, chart_key, [F.desc("play_count"), "song_id"], k)

    next_month = f"if({MONTH_KEY} % 100 = 12, {MONTH_KEY} + 100 - 11, {MONTH_KEY} + 1) AS {MONTH_KEY}"
    prev_month = counts.selectExpr(
        next_month, "genre_id", "song_id", "struct(-play_count, song_id) AS standing"
    )
    entry_key = [*chart_key, "song_id"]
    prev_entries = materialize(prev_month.join(chart, entry_key, "left_semi"))
    pairs = skew_join(
        prev_month.selectExpr(*chart_key, "standing AS rival"), prev_entries, chart_key
    )
    prev_ranks = (
        pairs.where("rival <= standing")
        .groupBy(*entry_key)
        .agg(F.expr("int(count(*)) AS previous_place"))
    )
    return (
        chart.join(prev_ranks, entry_key, "left")
        .join(song.select("song_id", "song_name"), "song_id")
        .withColumn("month", month_label(MONTH_KEY))
        .select(
            "month",
            "genre_id",
            "place",
            "song_id",
            "song_name",
            "play_count",
            "previous_place",
        )
    )


def heavy_hitter_songs(play_history: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the songs that account for at least 1 / ``one_in`` of a month's plays.

    Counting per song and month takes only one pre-aggregated shuffle, so ``estimated_plays`` is exact.
    """
    counts = _song_months(play_history)
    month_totals = counts.groupBy(MONTH_KEY).agg(
        F.expr("sum(play_count) AS month_plays")
    )
    # Safe to broadcast: there is only one row per calendar month.
    heavy_hitters = counts.join(F.broadcast(month_totals), MONTH_KEY).where(
        f"play_count * {one_in} >= month_plays"
    )
    return heavy_hitters.select(
        month_label(MONTH_KEY).alias("month"),
        "song_id",
        F.col("play_count").alias("estimated_plays"),
        "month_plays",
    )


def estimate_artist_audience(
    play_history: DataFrame, song: DataFrame, precision: int = 13
) -> DataFrame:
    """Estimate each artist's distinct listeners per month and over all time (``period`` 'all').

    Monthly HyperLogLog sketches of at most ``2 ** precision`` buckets (about 1.2% error at 13) are unioned
    for the all-time estimate. Plays are scanned once, and even a top artist's sketch is only a few kilobytes.
    """
    plays = play_history.join(_song_groups(song), "song_id")
    monthly = plays.groupBy("artist_id", month_key("play_date").alias(MONTH_KEY)).agg(
        F.expr("count(*) AS play_count"),
        F.hll_sketch_agg("listener_id", precision).alias("audience"),
    )
    all_time = monthly.groupBy("artist_id").agg(
        F.expr("sum(play_count) AS play_count"),
        F.hll_union_agg("audience").alias("audience"),
    )
    return union_all([monthly, all_time]).select(
        "artist_id",
        _month_label_or_default("all").alias("period"),
        "play_count",
        F.hll_sketch_estimate("audience").alias("listeners"),
    )


def _song_groups(song: DataFrame) -> DataFrame:
    return song.select("song_id", "genre_id", "artist_id").fillna(
        UNKNOWN_ID, ["genre_id", "artist_id"]
    )


def _song_months(play_history: DataFrame) -> DataFrame:
    grouped = play_history.groupBy("song_id", month_key("play_date").alias(MONTH_KEY))
    return grouped.agg(F.expr("count(*) AS play_count"))


def _month_label_or_default(default: str | None) -> Column:
    return F.when(F.isnotnull(MONTH_KEY), month_label(MONTH_KEY)).otherwise(default)
