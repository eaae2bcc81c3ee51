"""Predefined queries that run the corpus operators with production settings on a directory of tables.

Each is a function of ``(spark, data_dir)`` that reads entire ``<table>.parquet`` files and returns a compact
report with digests in place of texts. ``queries_sql`` provides DuckDB equivalents where SQL can express them.
"""

import hashlib
import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import url_filter, warc
from playmart.llm.bpe import BytePairCoder
from playmart.llm.clustering import cluster_vectors
from playmart.llm.decontamination import find_leaks
from playmart.llm.frames import nested_literal, null_safe_join_key, read_table
from playmart.llm.jaccard import near_duplicate_classes
from playmart.llm.language import fit_language_model
from playmart.llm.mixing import plan_mix, assign_cyclic_weights
from playmart.llm.repeats import remove_repeated_spans
from playmart.llm.top_k import top_inner_products
from playmart.llm.toxicity import THRESHOLD, fit_toxicity
from playmart.llm.vector_codes import compress_vectors
from playmart.llm.vectors import quantize_embeddings
from playmart.operators.relational import skew_join
from playmart.scratch import materialize, new_scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Curated URL allow/block list: (verdict, host, path prefix).
URL_LIST = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; report each document's removal counts and output digest."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(binary(array_join(CAST(pieces AS array<string>), '')), 256) AS kept_sha256",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in shared scratch storage, read them back, and report each page's record."""
    path = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    records = warc.read_archives(spark, path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to steps of 1/256 and find the top five inner products for each id divisible by 50."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"), 256)
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report digests of both results."""
    return token_report(read_table(spark, data_dir, "documents")).drop("packed_ids")


def token_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's packed token ids, token count, and digests of the ids and the decoded text.

    ``tokenizer_dir`` must contain ``RANK_FILE``, and defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer = BytePairCoder.from_rank_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    return tokenizer.round_trip(docs).selectExpr(
        "doc_id",
        "length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "packed_ids",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and which has the highest coverage."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    best_match = F.expr(
        "min_by(struct(item_id, coverage, reparameterised), struct(-coverage, item_id)) AS best"
    )
    per_document = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_match
    )
    report = docs.select("doc_id").join(per_document, "doc_id", "left")
    return report.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0) AS coverage",
        "coalesce(best.reparameterised, false) AS reparameterised",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using ``URL_LIST``, falling back to rules mined from the listed URLs' verdicts."""
    pages = read_table(spark, data_dir, "pages")
    list_matches = materialize(
        url_filter.match_url_list(pages, url_filter.create_url_list(spark, URL_LIST))
    )
    return url_filter.classify_urls(
        pages, list_matches, url_filter.mine_block_rules(list_matches)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a quarter of the labels held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scores = model.score(docs).select("document.doc_id", "score")
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at Jaccard similarity 0.8 over 5-word shingles."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the languages of every document, with a fifth of the documents held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    predictions = fit_language_model(docs.where(~held_out)).identify(docs)
    languages = F.array_join("mixture.lang", " ").alias("languages")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", languages
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document for a budget of 150% of the corpus, capped at two epochs.

    Source weights cycle through 3, 1 and 2. The mixes at half and a quarter of the budget are nested subsets.
    """
    docs = read_table(spark, data_dir, "documents")
    mix = plan_mix(
        docs,
        assign_cyclic_weights(docs, (3, 1, 2)),
        budgets=(1.5, 0.75, 0.375),
        max_epochs=2,
    )
    return mix.allotments().selectExpr(
        "doc_id",
        "size",
        "source_size",
        "targets[0] AS target",
        "size * copies[0] AS taken",
        "size * copies[1] AS taken_at_half",
        "size * copies[2] AS taken_at_quarter",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=8) on the 64-dimensional embeddings, quantized to steps of 1/1024, and report the inertia."""
    embeddings = read_table(spark, data_dir, "embeddings").where("size(embedding) = 64")
    clustering = cluster_vectors(
        quantize_embeddings(embeddings, 1024), k=8, rounds=10, seed=3
    )
    inertia_by_cluster = dict(
        clustering.members.groupBy("cluster").sum("distance").collect()
    )
    inertias = [
        inertia_by_cluster.get(cluster, 0)
        for cluster in range(len(clustering.centroids))
    ]
    digests = list(map(_digest_integers, clustering.centroids))
    return clustering.members.select(
        "*",
        nested_literal(inertias, "array<long>")[F.col("cluster")].alias(
            "cluster_inertia"
        ),
        F.lit(sum(inertias)).cast("long").alias("inertia"),
        nested_literal(digests, "array<string>")[F.col("cluster")].alias(
            "centroid_sha256"
        ),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-quantize embeddings (1/256 steps, 16 codebooks of 64 entries) and report errors per vector and label."""
    vectors = quantize_embeddings(
        read_table(spark, data_dir, "embeddings"), 256
    ).withColumn("label", null_safe_join_key("label"))
    compression = compress_vectors(
        vectors, parts=16, entries=64, rounds=2, keep=("vec_id", "label")
    )
    per_label = materialize(
        compression.codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    digest = _digest_integers(
        value
        for codebook in compression.codebooks
        for entry in codebook
        for value in entry
    )
    return skew_join(compression.codes, per_label, "label").selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )


def _digest_integers(integers: Iterable[int]) -> str:
    return hashlib.sha256(",".join(map(str, integers)).encode()).hexdigest()


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
