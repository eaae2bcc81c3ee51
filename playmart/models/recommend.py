"""Recommend songs that are popular among listeners with similar taste.

Listeners and songs are co-clustered in alternating steps. The most popular songs each seed one cluster (``circle``).
A listener is assigned to the cluster whose songs they play most, and a song is then assigned to the cluster where
it is most overrepresented. Each step is a join and a sum over (listener, song) pairs, so the cost scales
with the number of plays rather than with listeners times songs.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.operators.ordering import number_rows
from playmart.operators.relational import (
    explode_range,
    last_per_key,
    top_per_group,
    union_all,
)
from playmart.scratch import ScratchScope, materialize

NUM_CLUSTERS = 128
"""Default number of clusters. The cluster count also bounds the size of every broadcast table in this module."""

PRIOR_STRENGTH = 10
"""Smoothing pseudocount: the number of average listeners or plays added to every cluster and song."""


def recommend_songs(
    play_history: DataFrame,
    cutoff_date: date,
    k: int = 10,
    num_iterations: int = 1,
    num_clusters: int = NUM_CLUSTERS,
) -> DataFrame:
    """Recommend ``k`` unplayed songs for each listener, training on plays before ``cutoff_date``.

    ``score`` estimates the fraction of the listener's cluster that plays the song. A listener gets fewer than
    ``k`` rows only if they have played nearly everything. A higher ``num_clusters`` distinguishes finer
    tastes, which suits a larger audience; all listeners and songs are included regardless of the cluster count.
    """
    training = play_history.where(F.col("play_date") < cutoff_date)
    with ScratchScope() as scope:
        play_counts = materialize(
            training.groupBy("listener_id", "song_id").agg(F.expr("count(*) AS plays"))
        )
        songs, listeners = run_concurrently(
            play_counts.sparkSession,
            lambda: materialize(
                play_counts.groupBy("song_id").agg(
                    F.expr("count(*) AS audience"), F.expr("sum(plays) AS song_plays")
                )
            ),
            lambda: materialize(
                play_counts.groupBy("listener_id").agg(
                    F.expr("count(*) AS songs_heard"), F.expr("sum(plays) AS own_plays")
                )
            ),
        )
        num_listeners, total_plays = listeners.selectExpr(
            "greatest(count(*), 1)", "coalesce(sum(own_plays), 1)"
        ).first()
        songs = songs.withColumn("popularity", F.col("audience") / num_listeners)
        listeners = listeners.withColumn("play_share", F.col("own_plays") / total_plays)

        seeds = songs.orderBy(F.desc("audience"), "song_id").limit(num_clusters)
        seeds = seeds.selectExpr(
            "song_id", "song_id AS circle", "-ln(popularity) AS pull"
        )
        members = _assign_listener_clusters(play_counts, F.broadcast(seeds))
        for _ in range(num_iterations):
            members = _assign_listener_clusters(
                play_counts,
                _assign_song_clusters(play_counts, members, songs, listeners),
            )

        charts = _build_charts(play_counts, members, songs)
        candidates = _candidate_positions(listeners, members, charts, k).join(
            charts.drop("circle"), "position"
        )
        unplayed = candidates.join(play_counts, ["listener_id", "song_id"], "left_anti")
        scored = unplayed.groupBy("listener_id", "song_id").agg(
            F.expr("max(votes / voters) AS score")
        )
        recommendations = top_per_group(
            scored, ["listener_id"], [F.desc("score"), "song_id"], k
        )
        return scope.keep(
            recommendations.select("listener_id", "place", "song_id", "score")
        )


def _assign_listener_clusters(
    play_counts: DataFrame, song_clusters: DataFrame
) -> DataFrame:
    candidates = play_counts.join(song_clusters, "song_id").groupBy(
        "listener_id", "circle"
    )
    affinities = candidates.agg(F.expr("sum(plays * pull) AS pull"))
    return materialize(
        last_per_key(affinities, ["listener_id"], ["pull", "circle"]).drop("pull")
    )


def _assign_song_clusters(
    play_counts: DataFrame, members: DataFrame, songs: DataFrame, listeners: DataFrame
) -> DataFrame:
    shares = (
        members.join(listeners, "listener_id")
        .groupBy("circle")
        .agg(F.expr("sum(play_share) AS circle_share"))
    )
    plays = (
        play_counts.join(members, "listener_id")
        .groupBy("song_id", "circle")
        .agg(F.expr("sum(plays) AS plays"))
    )
    excess = (
        f"(plays - circle_share * song_plays) / (song_plays + {PRIOR_STRENGTH}) AS pull"
    )
    affinities = (
        plays.join(songs, "song_id")
        .join(F.broadcast(shares), "circle")
        .selectExpr("song_id", "circle", excess)
    )
    return materialize(last_per_key(affinities, ["song_id"], ["pull", "circle"]))


def _build_charts(
    play_counts: DataFrame, members: DataFrame, songs: DataFrame
) -> DataFrame:
    """Union the overall chart (``circle`` null) and the per-cluster charts, numbered by a global ``position``."""
    overall = songs.selectExpr("song_id", f"{PRIOR_STRENGTH} * popularity AS votes")
    listener_counts = (
        play_counts.join(members, "listener_id").groupBy("circle", "song_id").count()
    )
    by_cluster = listener_counts.join(overall, "song_id").selectExpr(
        "circle", "song_id", "count + votes AS votes"
    )
    entries = union_all([by_cluster, overall]).selectExpr("*", "-votes AS behind")
    return number_rows(entries, ["circle", "behind", "song_id"], "position").drop(
        "behind"
    )


def _candidate_positions(
    listeners: DataFrame, members: DataFrame, charts: DataFrame, k: int
) -> DataFrame:
    """Return the chart positions guaranteed to contain each listener's top ``k`` unplayed songs.

    The search depth is ``k`` plus the number of songs the listener has played. The overall chart is needed only
    when the cluster's chart is shorter than that.
    """
    extents = charts.groupBy("circle").agg(
        F.expr("min(position) AS first"), F.expr("count(*) AS length")
    )
    clusters = extents.join(members.groupBy("circle").count(), "circle")
    listener_clusters = listeners.join(members, "listener_id", "left").join(
        F.broadcast(clusters), "circle", "left"
    )
    depth = f"songs_heard + {k}"
    ranges = listener_clusters.fillna(0, ["length", "count"]).selectExpr(
        "listener_id",
        f"count + {PRIOR_STRENGTH} AS voters",
        f"stack(2, first, least({depth}, length), 1L, if(length < {depth}, {depth}, 0L)) AS (first, depth)",
    )
    return explode_range(ranges, "first", "depth", "position")
