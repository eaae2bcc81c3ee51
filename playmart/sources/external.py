"""Register data directories in the Spark catalog, the only way to give Spark a table's name or bucketing.

All tables are registered as external, so dropping one never deletes its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from playmart.sources.table import Table

_TRACKED_PARTITIONS = "spark.sql.hive.manageFilesourcePartitions"


def register_external_table(
    spark: SparkSession, name: str, table: Table, base: str, folders: Sequence[str]
) -> None:
    """Idempotently register the external table ``name``, with exactly ``folders`` under ``base`` as its partitions.

    The schema has the columns of ``table`` plus the partition columns that appear only in the directory paths.
    """
    if spark.conf.get(_TRACKED_PARTITIONS) != "true":
        raise RuntimeError(
            f"set {_TRACKED_PARTITIONS}, or a table would also show the folders of its earlier states"
        )
    partition_columns = {"write": "string", **dict.fromkeys(table.partitioning, "int")}
    column_defs = [
        table.ddl,
        *(
            f"{column} {data_type}"
            for column, data_type in partition_columns.items()
            if column not in table.columns
        ),
    ]
    bucket_clause = (
        f"CLUSTERED BY ({', '.join(table.bucketed_by)}) INTO {table.buckets} BUCKETS"
        if table.bucketed_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(column_defs)}) USING parquet"
        f" PARTITIONED BY ({', '.join(partition_columns)}) {bucket_clause} LOCATION {to_sql_literal(base)}"
    )
    if folders:
        partition_clauses = (
            f"PARTITION ({_values(folder, len(partition_columns))}) LOCATION {to_sql_literal(folder)}"
            for folder in folders
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partition_clauses)}")


@contextmanager
def passing_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for a temporary external table, and drop the table on exit."""
    name = f"playmart_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def to_sql_literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _values(partition_path: str, depth: int) -> str:
    segments = (
        segment.partition("=") for segment in partition_path.split("/")[-depth:]
    )
    return ", ".join(
        f"{column} = {to_sql_literal(value)}" for column, _, value in segments
    )
