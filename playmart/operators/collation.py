"""Collation-aware string comparison and grouping.

A ``collation`` is a Spark collation name, such as ``de_CI`` or ``UNICODE_AI``, or ``IGNORE_CASE``. Stored
values keep their original spelling, and results always contain plain strings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import fold_case_and_padding
from playmart.operators.relational import skew_join

EXACT = "UTF8_BINARY"

IGNORE_CASE = "IGNORE_CASE"
"""Compare strings after lowercasing and trimming trailing spaces, as many databases do.

Spark's ``UTF8_LCASE_RTRIM`` differs only for a few special letters, but uses sort instead of hash aggregation.
"""

IGNORE_CASE_AND_ACCENTS = "UNICODE_CI_AI_RTRIM"


def collation_key(column: str, collation: str) -> Column:
    """Return a key for comparing, grouping and joining ``column`` under ``collation``."""
    if collation == EXACT:
        return F.col(column)
    return (
        fold_case_and_padding(column)
        if collation == IGNORE_CASE
        else F.collate(column, collation)
    )


def collation_keys(
    df: DataFrame, columns: Sequence[str], collation: str
) -> list[Column]:
    """Return ``columns`` aliased as ``_<name>``, with string columns converted to collation keys."""
    types = dict(df.dtypes)
    return [
        collation_key(name, collation if types[name] == "string" else EXACT).alias(
            f"_{name}"
        )
        for name in columns
    ]


def group_by_collation(
    df: DataFrame, columns: Sequence[str], collation: str, *aggs: Column
) -> DataFrame:
    """Aggregate by ``columns`` under ``collation``. String keys take their group's minimum value by code point."""
    if collation == EXACT:
        return df.groupBy(*columns).agg(*aggs)
    groups = df.groupBy(*collation_keys(df, columns, collation))
    return groups.agg(*(F.min(name).alias(name) for name in columns), *aggs).drop(
        *(f"_{name}" for name in columns)
    )


def canonicalize_spelling(
    df: DataFrame, columns: Sequence[str], collation: str
) -> DataFrame:
    """Replace ``columns`` with their collation group's minimum values, so downstream steps can compare exactly."""
    if collation == EXACT:
        return df
    keyed = df.withColumn("_alike", F.struct(*collation_keys(df, columns, collation)))
    canonical = keyed.groupBy("_alike").agg(
        *(F.min(name).alias(name) for name in columns)
    )
    return skew_join(keyed.drop(*columns), canonical, "_alike").select(*df.columns)
