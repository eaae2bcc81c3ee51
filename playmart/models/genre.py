"""Predict a song's genre from songs that share its artist, playlists or listeners.

Every artist, playlist and listener votes for each of its songs with the most common genre of its other
songs. This leave-one-out mode needs only the voter's top two genres and the song's own label, so it costs one row
per link regardless of the number of genres, and a song's own label never leaks into its prediction. The three
voter types are weighted equally.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import map_concurrently
from playmart.operators.relational import skew_join, top_per_group, union_all
from playmart.scratch import ScratchScope, materialize

_VOTE_SCALE = 10**7


def predict_genres(
    song: DataFrame, playlist_song: DataFrame, play_history: DataFrame
) -> DataFrame:
    """Return each song's ``predicted_genre_id`` and ``confidence``, that genre's share of the votes.

    A song with no votes falls back to the most common genre of the other songs, with confidence 0.
    """
    labels = song.select("song_id", "genre_id")
    voter_links = (
        song.selectExpr("artist_id AS voter", "song_id").dropna(),
        playlist_song.selectExpr("playlist_id AS voter", "song_id").distinct(),
        play_history.selectExpr("listener_id AS voter", "song_id").distinct(),
    )
    with ScratchScope() as scope:
        score_dfs = map_concurrently(
            song.sparkSession,
            lambda links: _score_genres(skew_join(links, labels, "song_id")),
            voter_links,
        )
        scores = (
            union_all(score_dfs)
            .groupBy("song_id", "genre")
            .agg(F.expr("sum(score) AS score"))
        )
        top_genres = scores.groupBy("song_id").agg(
            F.expr("min_by(genre, struct(-score, genre)) AS winner"),
            F.expr("max(score) / sum(score) AS share"),
        )
        predictions = labels.join(top_genres, "song_id", "left").select(
            *labels.columns,
            F.coalesce("winner", _leave_one_out_mode(labels)).alias(
                "predicted_genre_id"
            ),
            F.expr("coalesce(share, 0D) AS confidence"),
        )
        return scope.keep(predictions)


def _score_genres(links: DataFrame) -> DataFrame:
    """Return each candidate ``genre`` per song for one voter type, with its share of the votes as ``score``.

    A vote is weighted by its genre's share of the voter's other songs. Adding 1 to both denominators
    down-weights voters with few other songs and songs with few voters. Votes are integers so that
    their sums don't depend on row order.
    """
    links = materialize(links)
    genre_counts = materialize(links.dropna().groupBy("voter", "genre_id").count())
    top_genres = top_per_group(
        genre_counts, ["voter"], [F.desc("count"), "genre_id"], 2
    )
    pivot_aggs = (
        F.expr(f"max({column}) FILTER (WHERE place = {rank}) AS {name}_{rank}")
        for rank in (1, 2)
        for column, name in (("genre_id", "genre"), ("count", "songs"))
    )
    voters = union_all(
        [top_genres, genre_counts.selectExpr("voter", "count AS labelled")]
    ).groupBy("voter")
    enriched_links = skew_join(
        links,
        materialize(voters.agg(F.expr("sum(labelled) AS labelled"), *pivot_aggs)),
        "voter",
    )

    leave_one_out = (
        f"struct(int(genre_id <=> genre_{n}) - songs_{n} AS behind, genre_{n} AS genre)"
        for n in (1, 2)
    )
    mode_expr = "if(genre_2 IS NULL, {0}, least({0}, {1}))".format(*leave_one_out)
    vote_weight = f"ceil(-favourite.behind / (labelled - int(genre_id IS NOT NULL) + 1) * {_VOTE_SCALE})"
    valid_votes = enriched_links.withColumn("favourite", F.expr(mode_expr)).where(
        "favourite.behind < 0"
    )
    candidates = valid_votes.groupBy("song_id", "favourite.genre")
    votes = materialize(
        candidates.agg(
            F.expr(f"sum({vote_weight}) AS votes"), F.expr("count(*) AS voters")
        )
    )
    voter_counts = votes.groupBy("song_id").agg(F.expr("sum(voters) + 1 AS turnout"))
    return skew_join(votes, voter_counts, "song_id").selectExpr(
        "song_id", "genre", "ceil(votes / turnout) AS score"
    )


def _leave_one_out_mode(labels: DataFrame) -> Column:
    """Return the most common genre, excluding the song's own label from the counts."""
    counts = labels.dropna(subset="genre_id").groupBy("genre_id").count()
    top_counts = dict(counts.orderBy(F.desc("count"), "genre_id").take(2))
    mode = next(iter(top_counts), None)
    ranking = sorted(
        (int(genre == mode) - song_count, genre)
        for genre, song_count in top_counts.items()
    )
    adjusted_mode = next(
        (genre for negated_count, genre in ranking if negated_count), None
    )
    return (
        F.when(F.col("genre_id") == mode, adjusted_mode).otherwise(mode).cast("bigint")
    )
