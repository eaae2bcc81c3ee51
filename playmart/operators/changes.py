"""Apply change logs to tables and diff table snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.relational import last_per_key


def apply_change_log(
    table: DataFrame, change_log: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return ``table`` with the upserts and deletes in ``change_log`` applied.

    A change record has the table's columns, the ``order_by`` columns and ``is_delete``. Only the latest
    change per key is applied, and changes with a null key are ignored. The operation is idempotent
    and unaffected by duplicate or out-of-order records.
    """
    changes = change_log.dropna(subset=list(key))
    unchanged = table.join(changes.select(*key).distinct(), list(key), "left_anti")
    upserts = (
        last_per_key(changes, key, order_by)
        .where("NOT is_delete")
        .select(*table.columns)
    )
    return upserts.unionByName(unchanged)


def diff_rows(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ, with ``change`` ('inserted', 'updated' or 'deleted').

    The ``before`` and ``after`` structs hold the old and new rows. The comparison is null-safe.
    """
    row = F.struct(*old.columns)
    joined = old.select(*key, row.alias("before")).join(
        new.select(*key, row.alias("after")), list(key), "full"
    )
    change = "CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'deleted' ELSE 'updated' END"
    return joined.where("NOT before <=> after").withColumn("change", F.expr(change))
