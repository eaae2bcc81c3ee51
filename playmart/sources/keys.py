"""Primary key validation that runs before every load."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.errors import KeyViolationError
from playmart.functions.dates import month_key
from playmart.operators.constraints import bad_keys, has_null
from playmart.operators.parcels import PartitionBuckets
from playmart.operators.relational import union_all
from playmart.sources.table import Table, Tables


class KeyPolicy(Enum):
    """How a job handles null or duplicate primary keys in plays and playlist entries.

    The ids of the five much smaller entity tables are always validated. They must also be positive,
    since the warehouse reserves 0 for its Unknown rows.

    Attributes:
        REFUSE: Fail without making changes if any key is null or duplicated.
        MERGE_COPIES: Deduplicate rows, as overlapping extracts require, and drop rows with nulls.
            These rows contain only key columns, so duplicates can't conflict.
        TRUST: Skip validation of these rows to avoid a shuffle. Suitable for a source store,
            whose own jobs keep these keys valid.
    """

    REFUSE = "refuse"
    MERGE_COPIES = "merge-copies"
    TRUST = "trust"

    def admit(self, df: DataFrame, table: Table) -> DataFrame:
        """Drop duplicates and rows with nulls from ``df`` if this policy requires it for ``table``."""
        return (
            df.dropna().distinct()
            if self is KeyPolicy.MERGE_COPIES and not _is_entity(table)
            else df
        )

    def admit_in_lots(
        self, keys: DataFrame, buckets: PartitionBuckets, partition: Column
    ) -> DataFrame:
        """Apply this policy to a large set of play or entry ``keys`` and cluster them by ``partition`` in one shuffle."""
        if self is not KeyPolicy.MERGE_COPIES:
            return buckets.gather(keys, partition)
        return buckets.add_up(
            keys.dropna().selectExpr("*", "1L AS copies"), partition, "copies"
        ).drop("copies")

    def check(self, source: Tables, tables: Sequence[Table]) -> None:
        """Raise ``KeyViolationError`` if any of ``tables`` has primary keys that this policy rejects."""
        tables_to_check = [
            table for table in tables if self is KeyPolicy.REFUSE or _is_entity(table)
        ]
        if not tables_to_check:
            return
        violations = (
            _find_key_violations(source, tables_to_check)
            .groupBy("table_name")
            .agg(F.count("*"), F.min("key"))
            .collect()
        )
        if violations:
            details = (
                f"{count} in {name}, such as {example}"
                for name, count, example in sorted(violations)
            )
            raise KeyViolationError(
                f"null, repeated or reserved primary keys: {'; '.join(details)}"
            )


def _is_entity(table: Table) -> bool:
    return len(table.key) == 1


def _find_invalid_composite_keys(df: DataFrame, table: Table) -> DataFrame:
    month = month_key(table.dated_by) if table.dated_by else F.lit(0)
    if not (buckets := PartitionBuckets.of(df.select(month))):
        return bad_keys(df, table.key)
    key_counts = buckets.add_up(
        df.selectExpr(*table.date_first(table.key), "1L AS row_count"),
        month,
        "row_count",
    )
    return key_counts.where((F.col("row_count") > 1) | has_null(table.key))


def _find_key_violations(source: Tables, tables: Sequence[Table]) -> DataFrame:
    """Return ``table_name`` and ``key`` for every violation. All entity tables share one shuffle."""
    violations = [
        _find_invalid_composite_keys(source[table.name], table).selectExpr(
            f"'{table.name}' AS table_name",
            f"string(struct({', '.join(table.key)})) AS key",
        )
        for table in tables
        if not _is_entity(table)
    ]
    if entity_tables := list(filter(_is_entity, tables)):
        ids = union_all(
            source[table.name].selectExpr(
                f"'{table.name}' AS table_name", f"{table.key[0]} AS id"
            )
            for table in entity_tables
        )
        invalid_ids = (
            ids.groupBy("table_name", "id")
            .count()
            .where("count > 1 OR id IS NULL OR id <= 0")
        )
        violations.append(
            invalid_ids.selectExpr("table_name", "string(struct(id)) AS key")
        )
    return union_all(violations)
