import hashlib

import pytest
from pyspark.sql import functions as F

from playmart.functions import dates, text
from playmart.functions.random import hash_to_letters, seeded_hash
from tests.support import at, day, make_df, collect_rows


def evaluate(spark, data_type, values, expression):
    return [
        row[0]
        for row in make_df(spark, f"x {data_type}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def test_round_to_minute_rounds_half_up(spark):
    timestamps = [
        "2024-09-08 00:10:29.999999",
        "2024-09-08 00:10:30",
        "1969-12-31 23:59:45",
        "2025-01-01 00:00",
    ]
    expected = [
        "2024-09-08 00:10",
        "2024-09-08 00:11",
        "1970-01-01 00:00",
        "2025-01-01 00:00",
    ]
    assert evaluate(
        spark, "timestamp_ntz", map(at, timestamps), dates.round_to_minute(F.col("x"))
    ) == [*map(at, expected)]


def test_date_keys_round_trip(spark):
    keys_df = make_df(
        spark, "x date", [(day("2024-02-29"),), (day("0999-12-31"),)]
    ).select(dates.date_key("x").alias("key"), dates.month_key("x").alias("month"))
    assert collect_rows(
        keys_df, "key", dates.date_from_key("key"), dates.month_label("month")
    ) == [
        (20240229, day("2024-02-29"), "2024-02"),
        (9991231, day("0999-12-31"), "0999-12"),
    ]


@pytest.mark.parametrize(
    ("start", "months", "expected"),
    [
        ("2025-03-31", 1, "2025-02-28"),
        ("2024-02-29", 12, "2023-02-28"),
        ("2025-06-15", 7, "2024-11-15"),
    ],
)
def test_subtract_months_clamps_to_month_end(start, months, expected):
    assert dates.subtract_months(day(start), months) == day(expected)


def test_is_blank_matches_only_empty_strings_and_ascii_spaces(spark):
    values = ["", "  ", "\t", "\N{NO-BREAK SPACE}", None]
    assert evaluate(spark, "string", values, text.is_blank("x")) == [
        True,
        True,
        False,
        False,
        None,
    ]


def test_case_folding_preserves_leading_spaces_and_accents(spark):
    assert evaluate(
        spark, "string", [" ÉЖ  ", "a\t"], text.fold_case_and_padding("x")
    ) == [" éж", "a\t"]


def test_normalize_name_ignores_word_order_case_accents_and_punctuation(spark):
    names = ["Zoë O'Hara", "o hara,  ZOË", "?!", None]
    assert evaluate(spark, "string", names, text.normalize_name("x")) == [
        "hara o zoe",
        "hara o zoe",
        None,
        None,
    ]


def test_strings_one_edit_apart_share_deletion_variant(spark):
    names = ["maria", "marja", "mara", "mraia", "moira"]
    original_variants, *typo_variants, unrelated_variants = evaluate(
        spark, "string", names, text.deletion_variants("x")
    )
    assert all(set(original_variants) & set(variants) for variants in typo_variants)
    assert not set(original_variants) & set(unrelated_variants)


def test_seeded_hash_matches_md5_prefix(spark):
    expected = int(hashlib.md5(b"7:2024-02-29").hexdigest()[:15], 16)
    assert evaluate(spark, "date", [day("2024-02-29")], seeded_hash(7, "x")) == [
        expected
    ]


def test_hash_to_letters_uses_exact_integer_arithmetic(spark):
    hash_value = 2**60 - 1
    expected = "".join(
        chr(97 + hash_value // 26**position % 26) for position in range(6)
    )
    assert evaluate(spark, "bigint", [hash_value], hash_to_letters("x", 6)) == [
        expected
    ]
