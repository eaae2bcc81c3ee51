"""Upsert or delete rows in a stored table, rewriting only the affected partitions with an anti join and a union."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from playmart.operators.relational import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    skew_join,
)
from playmart.sources.store import Transaction


def upsert(
    transaction: Transaction, table_name: str, keys: DataFrame, updates_df: DataFrame
) -> None:
    """Delete the rows that match ``keys`` and insert ``updates_df``. Any number of rows may share a key.

    ``keys`` must include the columns that the table is partitioned by.
    """
    affected_partitions = transaction.partitions_of(table_name, keys)
    unchanged_df = skew_join(
        transaction.read_partitions(table_name, affected_partitions),
        keys,
        keys.columns,
        "left_anti",
    )
    transaction.replace_partitions(
        table_name,
        affected_partitions,
        unchanged_df.unionByName(transaction.layout(table_name).conform(updates_df)),
    )


def rewrite_buckets(
    transaction: Transaction,
    table_name: str,
    affected_partitions: Collection[str],
    keys: DataFrame,
    updates_df: DataFrame,
) -> None:
    """Delete the rows in ``affected_partitions`` that match ``keys`` and insert ``updates_df``.

    ``keys`` must be unique on the bucket columns. This rules out skewed buckets, so each is rewritten by one task
    without shuffling existing rows. Rows of ``updates_df`` that belong to other partitions are appended there.
    """
    table = transaction.layout(table_name)
    with transaction.read_bucketed(table_name, affected_partitions) as existing_df:
        # With a broadcast join, Spark would read by file rather than by bucket, and write more files.
        unchanged_df = existing_df.join(
            keys.hint("merge"), list(table.bucketed_by), "left_anti"
        )
        bucketed_updates_df = table.conform(updates_df).repartition(
            table.buckets, *table.bucketed_by
        )
        transaction.drop_partitions(table_name, affected_partitions)
        transaction.append(
            table_name, unchanged_df.unionByName(bucketed_updates_df), arranged=True
        )


def delete_keys(
    transaction: Transaction,
    table_name: str,
    keys_to_delete: DataFrame,
    key_column: str,
) -> None:
    """Delete the rows whose ``key_column`` value is in ``keys_to_delete``. Finding them requires a full table scan."""
    key_count = keys_to_delete.count()
    keys_to_delete = broadcast_if_small(keys_to_delete.select(key_column), key_count)
    if affected_partitions := transaction.partitions_of(
        table_name,
        skew_join(transaction[table_name], keys_to_delete, key_column, "left_semi"),
    ):
        remaining_df = skew_join(
            transaction.read_partitions(table_name, affected_partitions),
            keys_to_delete,
            key_column,
            "left_anti",
        )
        if (
            key_count <= MAX_BROADCAST_ROWS
            and transaction.layout(table_name).bucketed_by
        ):
            # The broadcast join doesn't shuffle the remaining rows, so rows from each bucket file are still co-located.
            transaction.drop_partitions(table_name, affected_partitions)
            transaction.append(table_name, remaining_df, arranged=True)
        else:
            transaction.replace_partitions(
                table_name, affected_partitions, remaining_df
            )
