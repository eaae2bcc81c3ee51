"""Bulk updates, inserts and deletes. Each returns a new DataFrame for the caller to write."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.ordering import highest, number_rows
from playmart.operators.relational import (
    anti_join_stored,
    any_of,
    first_per_key,
    flag_matches,
    union_all,
)


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply ``assignments`` where ``condition`` holds. All are evaluated against the row's original values."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def update_and_flag_changes(
    df: DataFrame, assignments: Mapping[str, Column], flag_col: str
) -> DataFrame:
    """Apply ``assignments`` and add ``flag_col``, which indicates whether any value changed."""
    has_changed = any_of(
        ~value.eqNullSafe(F.col(name)) for name, value in assignments.items()
    )
    return update_where(
        df.withColumn(flag_col, has_changed), F.col(flag_col), assignments
    )


def mask_columns(
    df: DataFrame,
    keys_to_mask: DataFrame,
    key: str,
    columns: Sequence[str],
    flag_col: str,
) -> DataFrame:
    """Set ``columns`` to null in rows whose key is in ``keys_to_mask``, and flag those rows in ``flag_col``."""
    flagged = flag_matches(df, keys_to_mask.select(key).distinct(), [key], flag_col)
    return update_where(flagged, F.col(flag_col), dict.fromkeys(columns, F.lit(None)))


def fill_from_donor(
    df: DataFrame, donors: DataFrame, key: str, group_col: str, column: str
) -> DataFrame:
    """Impute nulls in ``column`` from the group's donor row, recording its key in ``donor_<key>``.

    ``donors`` holds at most one row of the table per ``group_col`` value. Only rows that need imputation are joined.
    """
    needs_fill = F.isnull(column) & F.isnotnull(group_col)
    donor_values = donors.select(group_col, column, F.col(key).alias(f"donor_{key}"))
    return union_all(
        [
            df.where(~needs_fill),
            df.where(needs_fill).drop(column).join(donor_values, group_col, "left"),
        ]
    )


def rows_to_insert(
    existing: DataFrame,
    incoming: DataFrame,
    natural_key: Sequence[str],
    order_by: str,
    id_col: str,
) -> DataFrame:
    """Return the first incoming row for each natural key not in ``existing``, with a new surrogate id.

    Ids are assigned in ``order_by`` order, starting after the maximum existing id, or at 1 if there is none.
    """
    new_rows = anti_join_stored(
        first_per_key(incoming.drop(id_col), natural_key, [order_by]),
        existing,
        natural_key,
    )
    return number_rows(new_rows, [order_by], id_col, highest(existing, id_col))


def delete_matching(
    df: DataFrame, keys_to_delete: DataFrame, key: str, condition: Column
) -> DataFrame:
    """Return ``df`` without the rows that satisfy ``condition`` and whose key is in ``keys_to_delete``."""
    keys = keys_to_delete.select(F.col(key).alias("_doomed"))
    return df.join(keys, (F.col(key) == F.col("_doomed")) & condition, "left_anti")
