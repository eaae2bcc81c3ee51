"""Tests for the predefined queries, run against the sample tables."""

import hashlib

import duckdb
import pytest
from pyspark.sql import functions as F

from playmart.llm import queries, queries_sql
from tests.llm import test_jaccard, test_repeats
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def sql(sample):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings", "labels", "benchmark"):
            connection.execute(f"create view {name} as from '{sample}/{name}.parquet'")

        def run_query(query, result_df=None):
            if result_df is not None:
                connection.register("result", result_df.toArrow())
            return connection.execute(query).fetchall()

        yield run_query


@pytest.mark.parametrize(
    ("query", "stated"),
    [
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
        (queries.mixed_sources, queries_sql.MIXED_SOURCES),
        (queries.embedding_clusters, queries_sql.EMBEDDING_CLUSTERS),
        (queries.embedding_codes, queries_sql.EMBEDDING_CODES),
    ],
    ids=["archives", "embeddings", "mix", "clusters", "codes"],
)
def test_results_match_reference_sql(spark, sample, sql, query, stated):
    assert collect_sorted_rows(query(spark, sample)) == sorted(sql(stated))


def test_repeated_passages_match_brute_force(spark, sample, sql):
    assert collect_sorted_rows(queries.repeated_passages(spark, sample)) == [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in test_repeats.brute_force_deduplicate(
            sql("select doc_id, text from documents")
        )
    ]


def test_near_duplicates_match_brute_force(spark, sample, sql):
    expected = test_jaccard.brute_force_clusters(
        sql("select doc_id, text from documents")
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, sample)) == expected


def test_tokenization_round_trips_all_documents(spark, sample, sql):
    digests = collect_sorted_rows(
        queries.tokenized_documents(spark, sample), "doc_id", "decoded_sha256"
    )
    assert digests == sql("select doc_id, sha256(text) from documents order by all")


def test_flags_documents_containing_benchmark_text(spark, sample, sql):
    normalize_expr = (
        "regexp_replace(lower(text), '[^\\pL\\pN]+', ' ', 'g').trim() as plain"
    )
    from_clause = f"from (select doc_id, {normalize_expr} from documents) d, (select {normalize_expr} from benchmark) b"
    expected = sql(
        f"select distinct doc_id {from_clause} where contains(d.plain, b.plain) order by all"
    )
    flagged_df = queries.contaminated_documents(spark, sample).where("contaminated")
    assert expected and collect_sorted_rows(flagged_df, "doc_id") == expected


def test_listed_urls_use_verdict_of_longest_matching_rule(spark, sample, sql):
    verdicts = collect_sorted_rows(
        queries.url_verdicts(spark, sample),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert len(verdicts) == sql("select count(*) from pages")[0][0]
    for _, host, path, rule, verdict in verdicts:
        matching_rules = {
            domain + prefix: rule_verdict
            for rule_verdict, domain, prefix in queries.URL_LIST
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        }
        assert rule == max(matching_rules, key=len, default=None)
        assert (
            verdict == matching_rules[rule] if rule else verdict in ("allow", "block")
        )


def test_detects_toxicity_in_held_out_documents(spark, sample, sql):
    ((recall, false_positive_rate),) = sql(
        """select avg(predicted) filter (toxic = 1), avg(predicted) filter (toxic = 0)
           from result join labels using (doc_id) where held_out""",
        queries.toxicity_scores(spark, sample),
    )
    assert recall >= 0.6 and false_positive_rate <= 0.05


def test_detects_language_of_held_out_documents(spark, sample, sql):
    accuracy_sql = "select avg((lang_pred = lang)::int) from result join documents using (doc_id) where held_out"
    assert sql(accuracy_sql, queries.document_languages(spark, sample))[0][0] >= 0.98


@pytest.mark.parametrize(
    ("query", "table", "column", "changed"),
    [
        (
            queries.toxicity_scores,
            "labels",
            "toxic",
            "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)",
        ),
        (
            queries.document_languages,
            "documents",
            "lang",
            "if(crc32(string(doc_id)) % 5 = 0, 'other', lang)",
        ),
    ],
    ids=["toxicity", "languages"],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, sample, tmp_path, query, table, column, changed
):
    for name in ("documents", "labels"):
        df = spark.read.parquet(f"{sample}/{name}.parquet")
        df.withColumns(
            {column: F.expr(changed)} if name == table else {}
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    assert collect_sorted_rows(query(spark, tmp_path)) == collect_sorted_rows(
        query(spark, sample)
    )
