"""Integrity constraint checks. Parquet does not enforce constraints, so each operator returns the violations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import is_blank
from playmart.operators.collation import EXACT, group_by_collation
from playmart.operators.relational import any_of


def has_null(columns: Sequence[str]) -> Column:
    """Return whether any of ``columns`` is null."""
    return any_of(F.isnull(name) for name in columns)


def text_rules(column: str, max_length: int) -> dict[str, Column]:
    """Map each text rule's name to the condition under which ``column`` violates it."""
    return {"blank": is_blank(column), "too_long": F.length(column) > max_length}


def bad_text(df: DataFrame, column: str, max_length: int) -> DataFrame:
    """Return each row once per text rule that ``column`` violates. Nulls pass all rules.

    Adds ``violation`` ('blank' or 'too_long') and ``text_length`` in code points.
    """
    violations = explode_labels(df, "violation", text_rules(column, max_length))
    return violations.withColumn("text_length", F.length(column))


def find_duplicate_values(
    df: DataFrame, columns: Sequence[str], *aggs: Column, collation: str = EXACT
) -> DataFrame:
    """Return the combinations of ``columns`` that occur more than once, with ``row_count`` and ``aggs``.

    Strings are compared under ``collation``. Rows with a null in any of the columns are ignored.
    """
    non_null = df.dropna(subset=list(columns))
    return group_by_collation(
        non_null, columns, collation, F.count("*").alias("row_count"), *aggs
    ).where("row_count > 1")


def bad_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return primary key values that are duplicated or contain a null, with ``row_count``."""
    counts = df.groupBy(*key).agg(F.count("*").alias("row_count"))
    return counts.where((F.col("row_count") > 1) | has_null(key))


def find_orphan_ids(
    children: DataFrame, parents: DataFrame, column: str, *aggs: Column
) -> DataFrame:
    """Return foreign keys in ``column`` with no matching parent, with ``row_count`` and ``aggs``. Nulls are ignored.

    Child rows are aggregated by id before the join, so a hot key is reduced to a single row.
    """
    counts = (
        children.dropna(subset=[column])
        .groupBy(column)
        .agg(F.count("*").alias("row_count"), *aggs)
    )
    return counts.join(parents.select(column), column, "left_anti")


def explode_labels(
    df: DataFrame, label_col: str, conditions: dict[str, Column]
) -> DataFrame:
    """Return each row once per condition it satisfies, with the condition's label in ``label_col``."""
    labels = F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
    return (
        df.where(any_of(conditions.values()))
        .withColumn(label_col, F.explode(labels))
        .dropna(subset=[label_col])
    )
