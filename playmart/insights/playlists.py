"""Playlist analytics: owner engagement, song similarity and song centrality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.graph import bipartite_pagerank
from playmart.operators.relational import skew_join
from playmart.operators.similarity import most_similar
from playmart.scratch import ScratchScope


def owner_engagement(
    playlist: DataFrame, playlist_song: DataFrame, play_history: DataFrame
) -> DataFrame:
    """Return, per owned playlist, how many of its songs the owner has played, and how often."""
    owners = playlist.select("playlist_id", "listener_id").dropna()
    plays = play_history.groupBy("listener_id", "song_id").agg(
        F.expr("count(*) AS plays")
    )
    entries = skew_join(
        playlist_song.join(owners, "playlist_id"),
        plays,
        ["listener_id", "song_id"],
        "left",
    )
    counts = entries.groupBy("playlist_id").agg(
        F.expr("count(*) AS song_count"),
        F.expr("count(plays) AS played_songs"),
        F.expr("sum(plays) AS play_count"),
    )
    engagement = owners.join(counts, "playlist_id", "left").fillna(0)
    return engagement.withColumn(
        "played_share", F.try_divide("played_songs", "song_count")
    )


def similar_songs(
    playlist_song: DataFrame, k: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return each song's ``k`` most similar songs by the Jaccard similarity of their playlist sets."""
    columns = (
        "item AS song_id",
        "place",
        "other AS other_song_id",
        "shared AS shared_playlists",
        "similarity",
    )
    with ScratchScope() as scope:
        return scope.keep(
            most_similar(
                playlist_song, "song_id", "playlist_id", k, min_shared
            ).selectExpr(*columns)
        )


def song_centrality(playlist_song: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each song's PageRank score in the bipartite song-playlist graph."""
    scores = bipartite_pagerank(playlist_song, "song_id", "playlist_id", damping)
    return scores.withColumnRenamed("degree", "playlist_count")
