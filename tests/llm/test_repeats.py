import random
from itertools import groupby, pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.arrays import lengths_to_offsets
from playmart.llm.fragments import Fragmenter
from playmart.llm.packing import RecordBuckets, joined
from playmart.llm.repeats import (
    _RepeatSearch,
    remove_repeated_spans,
    deduplicate_passages,
)
from playmart.llm.suffix_array import suffix_arrays
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def brute_force_deduplicate(rows, length=50):
    """Return (doc_id, size in bytes, removed spans, remaining bytes) for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(texts):
        for start in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[start : start + length], doc_id)
    results = []
    for doc_id, text in texts:
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if first_doc_by_window[text[start : start + length]] < doc_id:
                removed_mask[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        remaining = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results.append(
            (doc_id, len(text), list(zip(boundaries[::2], boundaries[1::2])), remaining)
        )
    return sorted(results)


def found(docs_df, *args, **kwargs):
    rows = remove_repeated_spans(docs_df, *args, **kwargs).collect()
    return sorted(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), b"".join(row.pieces))
        for row in rows
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.binary(max_size=30) | st.text("ab", max_size=60).map(str.encode),
        min_size=1,
        max_size=6,
    )
)
def test_suffix_arrays_match_naive_suffix_sort(texts):
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    expected = [
        pos
        for start, end in pairwise(offsets)
        for pos in sorted(range(start, end), key=lambda pos: data[pos:end])
    ]
    assert suffix_arrays(np.frombuffer(data, np.uint8), offsets).tolist() == expected


@pytest.mark.parametrize(
    ("length", "hot_count"),
    [(50, 10_000), (50, 0), (12, 10_000)],
    ids=["plain", "hot", "short"],
)
def test_removed_spans_match_brute_force(spark, length, hot_count):
    rng = random.Random(length)
    passages = [
        make_random_text(1, 60),
        make_random_text(2, 15, "äöü語"),
        "ab" * 150,
        " " * 200,
        "".join(rng.choices("ab", k=900)),
    ]

    def make_excerpt():
        passage = rng.choice(passages)
        start = rng.randrange(len(passage) // 2)
        return passage[start : start + rng.randint(30, 220)] + "".join(
            rng.choices("abc", k=rng.randrange(9))
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            "".join(make_excerpt() for _ in range(rng.randint(1, 4)))
            for _ in range(300)
        ),
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    rows += [*rows[25:30], (rows[40][0], rows[41][1] + rows[40][1])]
    assert found(documents(spark, rows), length, hot_count) == brute_force_deduplicate(
        rows, length
    )


def test_handles_min_length_overlaps_document_boundaries_and_long_texts(spark):
    text = make_random_text(3, 40)
    long_text = make_random_text(4, 40_000)
    rows = [
        (1, text[:100]),
        (2, text[100:200]),
        (3, f"<{text[:49]}>"),
        (4, f"[{text[:50]}]"),
        (5, text[70:130]),
    ]
    rows += [
        (6, text[:200]),
        (7, long_text + long_text),
        (8, f"{long_text[:150_000]}#{long_text[150_000:]}"),
    ]
    spans_by_doc = {
        doc_id: spans for doc_id, _, spans, _ in found(documents(spark, rows)) if spans
    }
    assert spans_by_doc == {
        4: [(1, 51)],
        6: [(0, 200)],
        8: [(0, 150_000), (150_001, len(long_text) + 1)],
    }


def test_preserves_other_columns_and_drops_partial_utf8_characters(spark):
    shared_text = make_random_text(5, 12)
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                (1, f"{shared_text}é"),
                (2, f"a{shared_text}èb"),
                (3, None),
                (None, shared_text),
            ],
        )
    )
    deduped_df = deduplicate_passages(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, shared_text),
        (1, f"{shared_text}é"),
        (2, "ab"),
        (3, ""),
    ]
    assert collect_sorted_rows(deduped_df.drop("text")) == collect_sorted_rows(
        docs_df.drop("text")
    )


def test_preserves_complete_characters_adjacent_to_removed_span(spark):
    # Character pairs whose UTF-8 encodings share one to three bytes. The U+FFFD input is synthetic.
    suffix_pairs = ["éĩ", "語瞞", "語窞", "🙂🚂", "🙂\U00020642", "🙂\U0005f642"]
    prefix_pairs = ["éè", "語言", "語誠", "🙂\U00020000", "🙂🚀", "🙂🙃"]
    rows, expected = [], []
    for adjacent_char in ("�", "é", "語", "🙂", ""):
        for before, after in zip(suffix_pairs, prefix_pairs, strict=True):
            doc_id = len(rows)
            shared_text = make_random_text(len(rows), 15)
            original = (doc_id, before[0] + shared_text + after[0])
            rows += [
                original,
                (
                    doc_id + 1,
                    adjacent_char + before[1] + shared_text + after[1] + adjacent_char,
                ),
            ]
            expected += [original, (doc_id + 1, 2 * adjacent_char)]
    assert collect_sorted_rows(deduplicate_passages(documents(spark, rows))) == expected


def test_empty_input_returns_no_rows(spark):
    assert found(documents(spark, [])) == []


def test_task_receives_complete_buckets_one_at_a_time(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    buckets = RecordBuckets.at_least(
        np.dtype([("key", "u8")]), lambda records: records["key"], count=7, tasks=2
    )

    def to_records(batches):
        return (batch["id"].to_numpy().view(buckets.dtype) for batch in batches)

    def emit_bucket_keys(batches):
        for records in buckets.each(batches):
            yield pa.record_batch({"keys": [np.sort(records["key"]).astype(np.int64)]})

    actual = collect_sorted_rows(
        buckets.fill(spark.range(100), to_records).mapInArrow(
            emit_bucket_keys, "keys array<long>"
        )
    )
    bucket_ordered_keys = sorted(range(100), key=lambda key: key % 8)
    assert actual == [
        (list(keys),) for _, keys in groupby(bucket_ordered_keys, lambda key: key % 8)
    ]


def make_text_batch(texts):
    zeros = np.zeros(len(texts), np.int32)
    return pa.record_batch(
        {
            "doc_id": np.arange(len(texts)),
            "version": zeros,
            "start": zeros,
            "text": texts,
        }
    )


def assert_spans_match_brute_force(texts, matches):
    (batch,) = Fragmenter(50).spans(joined(matches))
    spans_by_doc = {
        row["doc_id"]: [(span["start"], span["end"]) for span in row["spans"]]
        for row in batch.to_pylist()
    }
    assert spans_by_doc == {
        doc_id: spans
        for doc_id, _, spans, _ in brute_force_deduplicate(enumerate(texts))
        if spans
    }


def test_suffix_array_size_does_not_grow_with_duplicate_count(monkeypatch):
    def spy_suffix_arrays(data, offsets):
        byte_counts[-1] += len(data)
        return suffix_arrays(data, offsets)

    monkeypatch.setattr("playmart.llm.fragments.suffix_arrays", spy_suffix_arrays)
    fragmenter = Fragmenter(50)
    passage = make_random_text(6, 400)
    byte_counts = []
    for num_copies in (1, 7):
        byte_counts.append(0)
        texts = num_copies * [
            passage,
            "#".join(
                passage[start : start + 150] for start in range(0, len(passage), 150)
            ),
        ]
        fragments = joined(
            list(fragmenter.scan([make_text_batch(texts)], fragmenter.dtype))
        )
        assert_spans_match_brute_force(texts, list(fragmenter.compare(fragments)))
    assert byte_counts[0] == byte_counts[1] > 0


def test_duplicate_hot_fragments_are_not_shuffled_per_window():
    fragmenter = Fragmenter(50)
    texts = 12 * [make_random_text(7, 400)]
    fragments = joined(
        list(fragmenter.scan([make_text_batch(texts)], fragmenter.dtype))
    )
    search = _RepeatSearch(
        fragmenter, SimpleNamespace(value=np.unique(fragments["anchor"]))
    )
    shuffled = joined(list(search._fragments([make_text_batch(texts)])))
    assert shuffled["windows"].sum() == fragments["windows"].sum()
    assert len(shuffled) <= len(fragments) + len(texts[0])
