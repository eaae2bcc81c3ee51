"""Tests for the corpus pipeline. All documents, including the toxic examples, are synthetic."""

import hashlib

import corpus_pipeline
from playmart.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import text
from tests.support import make_df, collect_sorted_rows


def write_tables(spark, data_dir, docs=(), labels=(), benchmark=()):
    docs_df = documents(spark, docs).selectExpr("*", "bigint(length(text)) AS n_chars")
    with_conflicting_columns(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, "item_id bigint, text string", benchmark).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    original = make_random_text(501, 200)
    passage = make_random_text(502, 60)
    question = make_random_text(503, 20)
    quote_template = make_random_text(504, 60) + "<{}>"
    injected_docs = dict(
        enumerate(
            [
                text(300, True),
                original,
                f"{original} again",
                passage,
                quote_template.format(passage),
            ],
            300,
        )
    )
    rows = [
        *((n, text(n, label)) for n, label in labels),
        *injected_docs.items(),
        (305, question),
        *enumerate(EDGE_CASE_TEXTS, 400),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*rows, (None, "no id"), (301, original)],
        labels,
        [(1, question)],
    )

    docs, dropped_ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes or stage is corpus_pipeline.tokenize
        dropped_ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    docs.select("doc_id").exceptAll(result.select("doc_id"))
                )
            ]
        )
        docs = result
    assert dropped_ids_by_stage == [[*range(0, 200, 5), 300], [302], [], [305], []]
    digests = dict(collect_sorted_rows(docs, "doc_id", "decoded_sha256"))
    for doc_id, expected_text in ((303, passage), (304, quote_template.format(""))):
        assert digests[doc_id] == hashlib.sha256(expected_text.encode()).hexdigest()


def test_removes_benchmark_item_quoted_in_multiple_documents_including_long_ones(
    spark, tmp_path
):
    question = make_random_text(503, 20)
    long_template = make_random_text(505, 40_000) + "<{}>"
    rows = [
        (1, f"[{question}]"),
        (2, f"({question}) and more"),
        (3, long_template.format(question)),
    ]
    tokens = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows, benchmark=[(1, question)])
    )
    expected_texts = {2: "() and more", 3: long_template.format("")}
    assert collect_sorted_rows(tokens, "doc_id", "decoded_sha256") == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected_texts.items()
    ]


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, write_tables(spark, tmp_path)))
        == []
    )
