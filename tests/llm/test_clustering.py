import hashlib
import random
import re

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.clustering import _Centroids, _Tiles, cluster_vectors
from playmart.llm.vectors import quantize_embeddings
from playmart.sources.external import passing_name
from tests.llm.corpus import with_conflicting_columns
from tests.llm.test_top_k import vectors
from tests.support import collect_sorted_rows

NAN, INFINITY = float("nan"), float("inf")


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def nearest(point, centres):
    """Return the squared distance to the nearest centroid and that centroid's index."""
    distances = (
        sum((a - b) ** 2 for a, b in zip(point, centre, strict=True))
        for centre in centres
    )
    return min((distance, index) for index, distance in enumerate(distances))


def reference_kmeans(points, centres, num_iterations):
    for _ in range(num_iterations):
        clusters = [[] for _ in centres]
        for point in points:
            clusters[nearest(point, centres)[1]].append(point)
        centres = [
            (
                [sum(column) // len(cluster) for column in zip(*cluster)]
                if cluster
                else centre
            )
            for cluster, centre in zip(clusters, centres, strict=True)
        ]
    return centres


def make_edge_case_vectors(spread, num_dims):
    """Return random rows including a heavily repeated vector, duplicate rows, a null ID and short vectors."""
    rng = random.Random(spread)
    rows = [
        (n, [rng.randint(-spread, spread) for _ in range(num_dims)])
        for n in range(-5, 200)
    ]
    rows += [(n, rows[0][1]) for n in range(200, 300)] + rows[:3]
    return [
        (None, [1] * num_dims),
        *sorted([*rows, (301, []), (302, [spread, -spread])]),
    ]


@pytest.mark.parametrize(
    ("shards", "spread"), [(4, 500), (3, 1), (1, 2**28)], ids=["plain", "ties", "large"]
)
def test_clusters_match_reference_kmeans(spark, shards, spread):
    rows = make_edge_case_vectors(spread, 7)
    points = [vector + [0] * (7 - len(vector)) for _, vector in rows]
    hashed_points = [
        (hashlib.sha256(f"5:{row[0]}".encode()).digest(), point)
        for row, point in zip(rows, points, strict=True)
    ]
    centroids = reference_kmeans(
        points, [point for _, point in sorted(hashed_points[1:])[:6]], 3
    )

    input_df = with_conflicting_columns(
        vectors(spark, [*rows, (400, None), (401, [1, None])])
    )
    clustering = cluster_vectors(
        input_df, 6, 3, seed=5, shards=shards, distances_per_block=100
    )
    assert clustering.centroids == centroids
    assert collect_sorted_rows(clustering.members, "vec_id", "distance", "cluster") == [
        (row[0], *nearest(point, centroids))
        for row, point in zip(rows, points, strict=True)
    ]


def test_distant_vectors_are_exact_and_raise_only_on_actual_overflow(spark):
    input_df = vectors(
        spark, [(1, [2**62, 2**62]), (2, [2**62, 2**62 - 3]), (3, [-(2**62), 0])]
    )
    clustering = cluster_vectors(input_df, 2, 4, shards=2)
    assert sorted(clustering.centroids) == [[-(2**62), 0], [2**62, 2**62 - 2]]
    assert collect_sorted_rows(clustering.members, "vec_id", "distance") == [
        (1, 4),
        (2, 1),
        (3, 0),
    ]
    with pytest.raises(Exception, match="OverflowError"):
        cluster_vectors(input_df, 1, 0)


def test_each_task_reads_one_shard_and_iteration_does_not_shuffle_tiles(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    centroids = _Centroids(np.zeros((2, 3, 1), np.int8), 100, np.dtype(np.int64))
    blocks = spark.sparkContext.parallelize(
        [(block, np.array([[1, -2], [2, -3]], np.int8)) for block in range(9)], 2
    )
    with passing_name(spark) as table_name:
        tiles = _Tiles.write(
            spark, blocks.flatMap(centroids.cut), 2, 6, table_name, str(tmp_path)
        )
        assert {
            len({tile.shard for tile in partition})
            for partition in tiles.all.glom().collect()
        } == {1}
        means = tiles.means(centroids, tiles.distances(centroids))
        assert collect_sorted_rows(means) == [(0, 0, 0, 1), (1, 0, 0, -3)]
        # Only the assignments (once for all shards) and the sums should be shuffled.
        plan = means._jdf.queryExecution().executedPlan().toString()
        assert re.findall(r"- Exchange hashpartitioning\((\w+)", plan) == [
            "shard",
            "block",
        ]
        assert plan.count("Bucketed: true") == 2


def test_quantization_drops_invalid_embeddings_and_rounds_down(spark):
    rows = [[0.999, -0.001, 5e6], [], None, [1.0, None], [NAN], [-INFINITY]]
    quantized = quantize_embeddings(
        embeddings(spark, [(n, row, None) for n, row in enumerate(rows)]), 256
    )
    assert collect_sorted_rows(quantized, "vec_id", "vector") == [
        (0, [255, -1, 1_280_000_000]),
        (1, []),
    ]


def test_ties_go_to_first_centroid_and_wrong_length_vectors_are_excluded(
    spark, tmp_path
):
    rows = [
        (1, [0.5] * 64, 1),
        (2, [0.5] * 64, None),
        (3, [0.5] * 63, 1),
        (4, None, 1),
        (5, [NAN] * 64, 1),
    ]
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    digest = hashlib.sha256(",".join(["512"] * 64).encode()).hexdigest()
    assert collect_sorted_rows(queries.embedding_clusters(spark, tmp_path)) == [
        (n, 0, 0, 0, 0, digest) for n in (1, 2)
    ]


def test_empty_table_has_no_clusters(spark, tmp_path):
    embeddings(spark, []).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert collect_sorted_rows(queries.embedding_clusters(spark, tmp_path)) == []
