"""Segment listeners by the genre distribution of their plays."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.functions.random import DEFAULT_SEED
from playmart.operators.ordering import number_rows
from playmart.operators.relational import skew_join
from playmart.scratch import ScratchScope, materialize


def segment_listeners(
    play_history: DataFrame,
    song: DataFrame,
    num_segments: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each listener's ``play_count`` and ``segment``, using k-means on their share of plays per genre.

    A null genre is treated as its own category. Features are sparse vectors, so any number of genres is supported.
    """
    with ScratchScope() as scope:
        genre_indices = number_rows(
            song.select("genre_id").dropna().distinct(), ["genre_id"], "axis"
        )
        song_genres = skew_join(song, genre_indices, "genre_id", "left").selectExpr(
            "song_id", "coalesce(axis, 0) AS axis"
        )
        # A sort-merge join would buffer all plays of a hit song in one task's memory.
        plays = skew_join(play_history, song_genres.hint("shuffle_hash"), "song_id")
        counts = plays.groupBy("listener_id", "axis").count()
        distributions = counts.groupBy("listener_id").agg(
            F.expr("sum(count) AS play_count"),
            F.expr("sort_array(collect_list(struct(axis, count))) AS mix"),
        )
        shares = F.expr("transform(mix.count, plays -> plays / play_count)")
        feature_vector = _sparse_vector(
            genre_indices.count() + 1, F.col("mix.axis"), shares
        )
        features_df = materialize(
            distributions.select(
                "listener_id", "play_count", feature_vector.alias("features")
            )
        )
        if features_df.isEmpty():
            return scope.keep(
                features_df.selectExpr("listener_id", "play_count", "0 AS segment")
            )
        model = KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
        ).fit(features_df)
        return scope.keep(
            model.transform(features_df).select("listener_id", "play_count", "segment")
        )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector via a JSON round trip, since Spark has no function that constructs one in the JVM."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector_struct = F.struct(
        F.struct(*(value.alias(name) for name, value in fields.items())).alias("vector")
    )
    return F.from_json(
        F.to_json(vector_struct), StructType().add("vector", VectorUDT())
    )["vector"]
