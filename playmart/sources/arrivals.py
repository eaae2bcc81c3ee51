"""Detect files added to a table without reading any of its rows.

A file is identified by the path, size and modification time in Spark's ``_metadata`` column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.sources.extracts import Extracts
from playmart.sources.store import Snapshot
from playmart.sources.table import Tables

FILE_METADATA_COLUMNS = {
    "file_path": "string",
    "file_size": "bigint",
    "file_time": "bigint",
}


def get_table_paths(tables: Tables, table_name: str) -> list[str]:
    """Return the paths that hold exactly the table's rows, or an empty list if it may be filtered or derived."""
    return tables.folders(table_name) if isinstance(tables, Extracts | Snapshot) else []


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add ``FILE_METADATA_COLUMNS`` to a DataFrame read directly from files. Filters on these columns prune files."""
    file_time_expr = "unix_micros(_metadata.file_modification_time) AS file_time"
    return df.selectExpr(
        "*", "_metadata.file_path", "_metadata.file_size", file_time_expr
    )


def list_new_files(paths: Sequence[str], known_files: DataFrame) -> list[str] | None:
    """List files under ``paths`` that are not in ``known_files``. Return ``None`` if a known file changed or is missing.

    The file paths are collected to the driver, but Spark lists at least as many to plan a scan of ``paths``.
    """
    spark = known_files.sparkSession
    # The binaryFile format returns one row per file and only opens files if the content column is selected.
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    current_files = (
        with_file_metadata(listing)
        .selectExpr(*FILE_METADATA_COLUMNS, "1 AS gain")
        .coalesce(spark.sparkContext.defaultParallelism)
    )
    file_diff = (
        current_files.union(known_files.selectExpr(*FILE_METADATA_COLUMNS, "-1"))
        .groupBy(*FILE_METADATA_COLUMNS)
        .agg(F.sum("gain").alias("gain"))
    )
    new_paths, stale_count = file_diff.selectExpr(
        "collect_list(if(gain > 0, file_path, NULL))", "count_if(gain < 0)"
    ).first()
    return None if stale_count else new_paths
