"""Self-join a corpus on the Jaccard similarity of word shingles, with Bayesian pruning.

The method follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012):

1. Exact duplicates are collapsed into one *node* with a MinHash signature.
2. Nodes that collide in an LSH band are candidates. Each bucket is split into blocks of bounded size,
   and a pair of blocks is a *tile*. Each candidate pair is assigned to the first band it collides in.
3. Each tile compares its pairs' signatures incrementally, and prunes a pair once the posterior probability
   that it meets the threshold falls below the tolerance.
4. The remaining pairs are joined to their texts and verified by exact shingle comparison.

Pairs are never materialized as rows. A tile emits one row per node, with its link count and a representative
of its connected component, so a large near-duplicate cluster is spread over many tasks and produces little output.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm import arrays, minhash
from playmart.llm.arrays import Batches
from playmart.llm.frames import exclude_doc_ids, written_steps
from playmart.llm.minhash import BAND_BYTES, Similarity
from playmart.operators.graph import connected_components
from playmart.operators.relational import skew_join, spread
from playmart.scratch import ScratchScope, materialize

NEAR_DUPLICATE = Similarity(shingle_words=5, threshold=0.8)
NODES_PER_BLOCK = 1024
WORDS_PER_BLOCK = 500_000

_CHUNK_BYTES = 1 << 20
_DIGEST_SQL = "unhex(sha2(coalesce(text, ''), 256))"
_SIGNATURE_SCHEMA = "doc_id long, digest binary, words long, signature binary"
_PRUNED_TILE_SCHEMA = "tile long, nodes array<long>, pairs binary"


def near_duplicate_classes(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE,
    nodes_per_block: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Return each document's ``doc_id``, ``class_id`` and ``n_links`` (its number of near duplicates).

    ``docs`` needs an integer ``doc_id`` and a ``text`` column; other columns are ignored. Text is lowercased and
    split on whitespace. Documents are linked if their similarity is at or above the threshold. A class is a
    connected component of linked documents, identified by its smallest ``doc_id``.

    A text shorter than the shingle size is treated as one shingle. Null and blank texts have no links.
    There is no limit on text length. Rows with a null id are dropped, duplicate rows count once, and different
    texts with the same id are treated as one document with their links combined.
    """
    texts = docs.where("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", f"{_DIGEST_SQL} AS digest", "text"
    )
    with written_steps(docs.sparkSession) as scope:
        signatures = materialize(
            texts.mapInArrow(
                partial(_compute_signatures, similarity), _SIGNATURE_SCHEMA
            ).distinct()
        )
        by_digest = signatures.where("words > 0").groupBy(
            "digest", "words", "signature"
        )
        nodes = by_digest.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
        nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

        tiles = _gather_tile_members(
            materialize(_build_tiles(nodes, similarity.bands, nodes_per_block)),
            nodes,
            "signature",
        )
        pruned = tiles.mapInArrow(
            partial(_prune_candidates, similarity.least_matches()), _PRUNED_TILE_SCHEMA
        )
        verified = materialize(
            _verify_tiles(materialize(pruned), nodes, texts, similarity)
        )

        link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
        totals = nodes.join(link_counts, "node", "left").selectExpr(
            "hex(digest) AS digest",
            "doc_id AS partner",
            "coalesce(links, 0) + copies - 1 AS links",
        )
        members = signatures.selectExpr("doc_id", "hex(digest) AS digest")
        members = materialize(
            skew_join(members, totals, "digest", "left").drop("digest")
        )
        edges = verified.select("doc_id", "partner").union(
            members.select("doc_id", "partner")
        )
        components = connected_components(edges, "doc_id", "partner").withColumnRenamed(
            "node", "doc_id"
        )
        doc_link_counts = members.groupBy("doc_id").agg(
            F.expr("coalesce(sum(links), 0) AS n_links")
        )
        classes = doc_link_counts.join(components, "doc_id", "left")
        return scope.keep(
            classes.selectExpr(
                "doc_id", "coalesce(root, doc_id) AS class_id", "n_links"
            )
        )


def drop_near_duplicate_docs(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE
) -> DataFrame:
    """Drop near duplicates, keeping the smallest ``doc_id`` per class. Null ids and all columns are preserved."""
    with ScratchScope() as scope:
        duplicates = near_duplicate_classes(docs, similarity).where(
            "doc_id != class_id"
        )
        return exclude_doc_ids(docs, scope.keep(duplicates.select("doc_id")))


def _build_tiles(nodes: DataFrame, bands: int, nodes_per_block: int) -> DataFrame:
    """Return each ``tile`` with its ``nodes``, the ``split`` index between its two blocks, and its ``bands``.

    Near duplicates share most of their buckets, so identical tiles are merged across bands.
    """
    keys = f"transform(sequence(0, {bands - 1}), band -> substring(signature, band * {BAND_BYTES} + 1, {BAND_BYTES}))"
    postings = nodes.selectExpr(
        "node", "words", f"posexplode({keys}) AS (band, bucket)"
    )
    num_blocks_sql = f"greatest(ceil(count(*) / {nodes_per_block}), ceil(sum(words) / {WORDS_PER_BLOCK}))"
    buckets = postings.groupBy("band", "bucket").agg(
        F.count("*").alias("size"), F.expr(f"{num_blocks_sql} AS blocks")
    )
    collisions = skew_join(
        postings, buckets.where("size > 1").drop("size"), ["band", "bucket"]
    )
    blocks = collisions.groupBy(
        "band", "bucket", "blocks", F.expr("pmod(xxhash64(node), blocks) AS block")
    )
    blocks = blocks.agg(F.expr("array_sort(collect_list(node)) AS nodes"))

    replicated = blocks.selectExpr("*", "explode(sequence(0, blocks - 1)) AS other")
    block_pairs = replicated.groupBy(
        "band", "bucket", F.least("block", "other"), F.greatest("block", "other")
    ).agg(
        F.expr("flatten(collect_list(nodes) FILTER (WHERE block <= other)) AS low"),
        F.expr("flatten(collect_list(nodes) FILTER (WHERE block > other)) AS high"),
        F.expr("max(block = other) OR count(*) = 2 AS is_whole"),
    )
    merged = block_pairs.where("is_whole").groupBy(
        F.expr("low || high AS nodes"), F.expr("size(low) AS split")
    )
    return merged.agg(F.collect_list("band").alias("bands")).withColumn(
        "tile", F.monotonically_increasing_id()
    )


def _gather_tile_members(
    tiles: DataFrame, node_attrs: DataFrame, *columns: str
) -> DataFrame:
    """Replace each tile's ``nodes`` with ``members``: structs of ``slot``, ``node`` and the node's ``columns``."""
    slots = skew_join(
        tiles.selectExpr("tile", "posexplode(nodes) AS (slot, node)"),
        node_attrs,
        "node",
    )
    members = spread(
        slots.select("tile", F.struct("slot", "node", *columns).alias("member")), "tile"
    )
    tile_members = members.groupBy("tile").agg(
        F.sort_array(F.collect_list("member")).alias("members")
    )
    return tile_members.join(tiles.drop("nodes").hint("shuffle_hash"), "tile")


def _verify_tiles(
    tiles: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return a row per tile and linked node, with its ``links`` count and representative doc id (``partner``)."""
    candidate_nodes = nodes.join(
        tiles.selectExpr("explode(nodes) AS node").distinct(), "node", "left_semi"
    )
    candidate_texts = texts.join(
        candidate_nodes.hint("shuffle_hash"), ["doc_id", "digest"]
    )
    node_attrs = candidate_texts.select("node", "doc_id", "copies", "text").distinct()
    members = _gather_tile_members(tiles, node_attrs, "doc_id", "copies", "text")
    return members.mapInArrow(
        partial(_verify_batches, similarity),
        "node long, doc_id long, partner long, links long",
    )


def _compute_signatures(similarity: Similarity, batches: Batches) -> Batches:
    for chunk in arrays.text_chunks(batches, _CHUNK_BYTES):
        lengths, minhashes = similarity.signatures(chunk["text"])
        signatures = pa.array(map(np.ndarray.tobytes, minhashes), pa.binary())
        yield chunk.drop_columns("text").append_column(
            "words", pa.array(lengths)
        ).append_column("signature", signatures)


def _prune_candidates(least_matches: list[int], batches: Batches) -> Batches:
    """Prune each tile to the nodes with a candidate pair, encoding the pairs as a bit-packed adjacency matrix."""
    for batch in batches:
        members = batch["members"].flatten()
        offsets = arrays.list_offsets(batch["members"])
        nodes = members.field("node").to_numpy()
        signatures = (
            arrays.to_utf8_buffers(members.field("signature"))[0]
            .view(np.uint16)
            .reshape(len(members), -1)
        )
        pruned_tiles = []
        for index, tile in enumerate(
            batch.select(["tile", "split", "bands"]).to_pylist()
        ):
            tile_slice = slice(offsets[index], offsets[index + 1])
            pairs = minhash.find_candidate_pairs(
                signatures[tile_slice], tile["split"], tile["bands"], least_matches
            )
            if (is_paired := pairs.any(axis=0) | pairs.any(axis=1)).any():
                bitmap = np.packbits(pairs[is_paired][:, is_paired]).tobytes()
                pruned_tiles.append(
                    {
                        "tile": tile["tile"],
                        "nodes": nodes[tile_slice][is_paired],
                        "pairs": bitmap,
                    }
                )
        if pruned_tiles:
            yield pa.RecordBatch.from_pylist(pruned_tiles)


def _verify_batches(similarity: Similarity, batches: Batches) -> Batches:
    for batch in batches:
        text_bytes = pc.binary_length(
            batch["members"].flatten().field("text")
        ).to_numpy()
        tile_bytes = np.diff(
            arrays.lengths_to_offsets(text_bytes)[arrays.list_offsets(batch["members"])]
        )
        for chunk in arrays.slices(tile_bytes, _CHUNK_BYTES):
            yield _find_tile_links(similarity, batch[chunk])


def _find_tile_links(similarity: Similarity, tiles: pa.RecordBatch) -> pa.RecordBatch:
    members = tiles["members"].flatten()
    tile_offsets = arrays.list_offsets(tiles["members"])
    doc_ids = members.field("doc_id").to_numpy()
    copies = members.field("copies").to_numpy()
    shingles, offsets = similarity.shingle_sets(members.field("text"))
    link_counts = np.zeros(len(members), np.int64)
    components = np.arange(len(members))
    for start, count, bitmap in zip(
        tile_offsets, np.diff(tile_offsets), tiles["pairs"].to_pylist(), strict=False
    ):
        left, right = np.divmod(
            np.unpackbits(np.frombuffer(bitmap, np.uint8)).nonzero()[0], count
        )
        is_similar = similarity.are_similar(
            shingles, offsets[start : start + count + 1], left, right
        )
        left, right = left[is_similar], right[is_similar]
        np.add.at(link_counts, start + left, copies[start + right])
        np.add.at(link_counts, start + right, copies[start + left])
        components[start : start + count] = start + minhash.connected_component_labels(
            count, left, right
        )
    min_doc_ids = doc_ids.copy()
    np.minimum.at(min_doc_ids, components, doc_ids)
    columns = {
        "node": members.field("node"),
        "doc_id": doc_ids,
        "partner": min_doc_ids[components],
        "links": link_counts,
    }
    return pa.record_batch(columns).filter(link_counts > 0)
