"""Validation checks for incoming source table rows, shared by all ingestion paths."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.collation import EXACT, IGNORE_CASE, collation_keys
from playmart.operators.constraints import text_rules
from playmart.operators.relational import any_of, skew_join
from playmart.sources.model import MAX_TEXT_LENGTH
from playmart.sources.table import Table, Tables


def has_invalid_text(table: Table) -> Column:
    """Return whether any text column is blank or too long. Evaluates to null instead of false if one is null."""
    return any_of(
        rule
        for name in table.text_columns
        for rule in text_rules(name, MAX_TEXT_LENGTH).values()
    )


def with_parent_flags(df: DataFrame, table: Table, parents: Tables) -> DataFrame:
    """Add a flag per foreign key marking whether the referenced row exists in ``parents``, for ``is_orphan``."""
    for column, parent in table.parents.items():
        df = skew_join(
            df,
            parents[parent].selectExpr(column, f"true AS has_{parent}"),
            column,
            "left",
        )
    return df


def is_orphan(table: Table) -> Column:
    """Return whether a row from ``with_parent_flags`` references a missing parent."""
    return any_of(
        F.isnotnull(column) & F.isnull(f"has_{parent}")
        for column, parent in table.parents.items()
    )


def with_match_key(
    df: DataFrame, columns: Sequence[str], collation: str = IGNORE_CASE
) -> DataFrame:
    """Add ``identity``, a match key over ``columns`` under ``collation``. It is null if any of them is null."""
    key_struct = F.struct(
        *(
            key.alias(str(index))
            for index, key in enumerate(collation_keys(df, columns, collation))
        )
    )
    # Grouping by a single string is faster than by a struct, but a string can't carry per-field Spark collations.
    match_key = (
        F.to_json(key_struct) if collation in (EXACT, IGNORE_CASE) else key_struct
    )
    return df.withColumn("identity", F.when(~any_of(map(F.isnull, columns)), match_key))
