"""Create the stored source tables from extracts, and profile them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.concurrency import run_concurrently
from playmart.operators.parcels import PartitionBuckets
from playmart.operators.relational import union_all
from playmart.sources.extracts import open_tables
from playmart.sources.keys import KeyPolicy
from playmart.sources.model import (
    PLAY_HISTORY,
    PLAYLIST_SONG,
    SOURCE_TABLES,
    define_applied_edits_table,
)
from playmart.sources.store import Transaction, Snapshot, TableStore
from playmart.sources.table import Table, Tables


def build_source(
    spark: SparkSession,
    extracts: str | Tables,
    source: str,
    tables: Sequence[Table] = SOURCE_TABLES,
    keys: KeyPolicy = KeyPolicy.REFUSE,
) -> Snapshot:
    """Load the extracts into the store at ``source``, overwriting existing tables and clearing their applied edits.

    Raises:
        InputRefused: An extract has a missing or mistyped column, or a primary key violation. The
            store is left unchanged.
    """
    extracts = open_tables(spark, extracts)
    store = TableStore(spark, source)
    with store.change() as txn:

        def load_table(table: Table) -> None:
            txn.create(table)
            _populate_table(txn, table, extracts[table.name], keys)
            if (applied_edits_name := define_applied_edits_table(table).name) in txn:
                txn.clear(applied_edits_name)

        validate_keys = partial(keys.check, extracts, tables)
        run_concurrently(
            spark, validate_keys, *(partial(load_table, table) for table in tables)
        )
    return store.snapshot()


def _populate_table(
    txn: Transaction, table: Table, df: DataFrame, keys: KeyPolicy
) -> None:
    if table in (PLAY_HISTORY, PLAYLIST_SONG):
        (partition_expr,) = txn.layout(table.name).partitioning.values()
        if buckets := PartitionBuckets.of(df.select(partition_expr)):
            df = table.conform(df).select(*table.date_first(table.columns))
            txn.append(
                table.name,
                keys.admit_in_lots(df, buckets, partition_expr),
                arranged=True,
            )
            return
    txn.append(table.name, keys.admit(df, table))


def profile_tables(tables: Tables) -> DataFrame:
    """Return exact row, null and distinct counts for each column of each table."""

    def profile_table(name: str) -> DataFrame:
        df = tables[name]
        stats_sql = ", ".join(
            f"struct('{column}' AS column_name, count(*) AS row_count,"
            f" count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count)"
            for column in df.columns
        )
        return df.selectExpr(f"array({stats_sql}) AS columns").selectExpr(
            f"'{name}' AS table_name", "inline(columns)"
        )

    return union_all(map(profile_table, tables))
