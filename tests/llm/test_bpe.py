import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from playmart.llm.bpe import MAX_FOLD_WORD_LENGTH, SPLIT_PATTERN, BytePairCoder
from playmart.llm.queries import RANK_FILE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def test_tokens_match_tiktoken_and_round_trip(spark):
    coder = BytePairCoder.from_rank_file(
        os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={}
    )
    rng = random.Random(1)
    fragments = [
        *"ae1'!   \n\t\x1c\x85\u00a0\u2003\u3000é語🙂“",
        "'ll",
        "the",
        "\u0301",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)),
    ]
    texts += ["a" * (MAX_FOLD_WORD_LENGTH + offset) for offset in (-1, 0, 1)]
    texts += [
        make_random_text(2, 5000),
        make_random_text(3, 2000).replace(" ", ""),
        " " * 5000 + "x",
    ]

    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    encoded = coder.encode(docs, block_bytes=20_000).select(
        "*", coder.decode(F.col("token_ids"))
    )
    for text, encoded_row, round_trip_row in zip(
        texts,
        collect_sorted_rows(encoded),
        collect_sorted_rows(coder.round_trip(docs)),
        strict=True,
    ):
        expected_tokens = reference_encoding.encode_ordinary(text or "")
        expected_bytes = (text or "").encode()
        assert encoded_row[1:] == (expected_tokens, expected_bytes)
        assert round_trip_row[1:] == (
            np.array(expected_tokens, "<u4").tobytes(),
            expected_bytes,
        )


def test_ties_merge_leftmost_and_input_rows_are_preserved(spark):
    coder = BytePairCoder(
        SINGLE_BYTES | {b"aa": 256, b"bc": 257, b"ab": 258, b"xyz": 300}
    )
    rows = [(None, "aaa"), (1, "abc"), (1, "abc"), (2, "xyz"), (3, "xyzx")]
    expected = [
        (None, [256, 97]),
        (1, [97, 257]),
        (1, [97, 257]),
        (2, [300]),
        (3, [120, 121, 122, 120]),
    ]
    assert collect_sorted_rows(coder.encode(documents(spark, rows))) == expected
    assert collect_sorted_rows(coder.encode(documents(spark, []))) == []
    edge_case_ids = spark.sql("VALUES (array(256, NULL, 299, -1, 9999, 255)), (NULL)")
    assert collect_sorted_rows(edge_case_ids.select(coder.decode(F.col("col1")))) == [
        (b"",),
        (b"aa\xff",),
    ]


def test_query_plan_does_not_print_the_vocabulary(spark, capsys):
    pair_ranks = {bytes(divmod(index, 256)): 256 + index for index in range(30_000)}
    encoded = BytePairCoder(SINGLE_BYTES | pair_ranks).encode(
        documents(spark, [(1, "abc")])
    )
    assert encoded.collect() == [(1, [pair_ranks[b"ab"], 99])]
    encoded.explain("formatted")
    assert len(capsys.readouterr().out) < 100_000


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256"):
        BytePairCoder({b"a": 0})
