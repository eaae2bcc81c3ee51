import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm import queries
from playmart.llm.vector_codes import (
    _Codebooks,
    compress_vectors,
    merge_reassigned_vectors,
)
from playmart.llm.vectors import VectorBlocks
from tests.llm.corpus import with_conflicting_columns
from tests.llm.test_clustering import (
    INFINITY,
    make_edge_case_vectors,
    embeddings,
    reference_kmeans,
    nearest,
)
from tests.llm.test_top_k import vectors
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("rounds", "spread"), [(4, 500), (2, 1), (0, 2**28)], ids=["plain", "ties", "large"]
)
def test_codes_match_reference_kmeans_and_decode_to_centroids(spark, rounds, spread):
    rows = make_edge_case_vectors(spread, 8)
    subvectors = [
        [(vector + [0] * 9)[start : start + 3] for start in (0, 3, 6)]
        for _, vector in rows
    ]
    codebooks = [
        reference_kmeans(points, list(points[1:11]), rounds)
        for points in zip(*subvectors, strict=True)
    ]
    expected = []
    for (vec_id, _), row_subvectors in zip(rows, subvectors, strict=True):
        errors, code = zip(*map(nearest, row_subvectors, codebooks), strict=True)
        decoded = [
            value
            for centroid_id, codebook in zip(code, codebooks, strict=True)
            for value in codebook[centroid_id]
        ]
        expected.append((vec_id, bytes(code), sum(errors), decoded))

    input_df = with_conflicting_columns(
        vectors(spark, [*rows, (400, None), (-401, [1, None])])
    )
    compression = compress_vectors(
        input_df, parts=3, entries=10, rounds=rounds, salt_rows=17
    )
    assert compression.codebooks == codebooks
    assert (
        collect_sorted_rows(
            compression.codes.select("*", compression.decode(F.col("code")))
        )
        == expected
    )


def count_shuffles(rdd):
    return len(set(re.findall(rb"ShuffledRDD\[\d+]", rdd.toDebugString())))


def test_shuffles_only_reassigned_subvectors(spark):
    blocks = VectorBlocks.of(
        vectors(spark, [(n, [n]) for n in range(10)]).coalesce(1), ["vec_id"], 1, 10
    )
    initial_codebooks = _Codebooks.of(np.array([[[0], [1]]], np.int8), blocks)
    assigned_rdd = blocks.matrices().flatMap(initial_codebooks.deal).partitionBy(3)
    updated_codebooks = initial_codebooks.moved(assigned_rdd)
    assert updated_codebooks.entries.tolist() == [[[0], [5]]]

    def get_row_ids(members):
        return sorted(np.frombuffer(members, initial_codebooks.member)["row"].tolist())

    split_rdd = assigned_rdd.map(updated_codebooks.sort_out, preservesPartitioning=True)
    reassigned = [
        (key, get_row_ids(members))
        for _, (_, outgoing) in split_rdd.collect()
        for key, members in outgoing
    ]
    assert reassigned == [((0, 0, 0), [1, 2])]
    merged_rdd = merge_reassigned_vectors(split_rdd)
    assert count_shuffles(merged_rdd) == count_shuffles(assigned_rdd) + 1
    assert sorted(
        (key, get_row_ids(members)) for key, members in merged_rdd.collect()
    ) == [
        ((0, 0, 0), [0, 1, 2]),
        ((0, 1, 0), [3, 4, 5, 6, 7, 8, 9]),
    ]


def test_sums_errors_by_label_with_nulls_as_one_group(spark, tmp_path):
    rows = [(n, [n / 16] * 16, n % 2) for n in range(64)]
    rows += [
        (64, [-4 / 256] * 16, None),
        (65, [4 + 2 / 256] * 16, None),
        (66, None, 0),
        (67, [INFINITY] * 16, 0),
    ]
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    # The initial centroids are 0, 16, ..., 1008. The first moves halfway to -4 and the last halfway to 1026.
    digest = hashlib.sha256(
        ",".join(map(str, [-2, *range(16, 1008, 16), 1017] * 16)).encode()
    ).hexdigest()
    assert collect_sorted_rows(
        queries.embedding_codes(spark, tmp_path).where("error > 0")
    ) == [
        (0, "00" * 16, 64, 64, digest),
        (63, "3f" * 16, 1296, 1296, digest),
        (64, "00" * 16, 64, 1360, digest),
        (65, "3f" * 16, 1296, 1360, digest),
    ]


def test_fewer_vectors_than_centroids_encode_losslessly_at_high_dimension_and_magnitude(
    spark,
):
    compression = compress_vectors(
        vectors(spark, [(2, [2**62] * 20_000), (1, [-(2**62)])]), 2, 64, 2
    )
    assert collect_sorted_rows(compression.codes) == [(1, b"\0\0", 0), (2, b"\1\1", 0)]


def test_empty_input_returns_no_codes(spark, tmp_path):
    embeddings(spark, []).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert collect_sorted_rows(queries.embedding_codes(spark, tmp_path)) == []
