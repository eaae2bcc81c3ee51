"""Synthetic documents for the tests."""

import random

from tests.support import make_df

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = "version start spans other pieces digest node score raw features document label id rejected content part"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t ",
    "?!",
    "7",
    "é",
    "🙂" * 30,
    "日本語のテキスト" * 9,
    "a\x00b " * 20,
    "x" * 3000,
]


def make_random_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def documents(spark, rows):
    return make_df(spark, "doc_id bigint, text string", list(rows))


def with_conflicting_columns(df):
    extra_columns = [
        name for name in CONFLICTING_COLUMNS.split() if name not in df.columns
    ]
    return df.selectExpr(
        "*", *(f"'my {name}' AS {name}" for name in extra_columns), "1 AS `odd.name`"
    )
