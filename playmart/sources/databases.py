"""Publish a store as a Spark catalog database so that consumers can query its tables by name.

``<database>.<table>`` is a view over an external table in ``<database>_files``, whose partitions are the directories
of one store snapshot. No data is copied. The next snapshot gets a new external table, and the view is repointed
atomically once that table is fully registered.
"""

import hashlib
import re
from collections.abc import Iterable
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

from playmart.errors import InputRefused
from playmart.files import Folder
from playmart.sources.external import register_external_table, to_sql_literal
from playmart.sources.table import Tables
from playmart.sources.views import LazyViews

if TYPE_CHECKING:
    from playmart.sources.store import Snapshot

# Dropping a database deletes its directory, so each gets an empty one here. These also record the store's database names.
_DATABASES_DIR = "_databases"


def open_database(spark: SparkSession, database: str) -> Tables:
    """Open a catalog database by name. The result can be passed to any job that reads tables."""
    return LazyViews(
        _list_table_names(spark, database),
        lambda table: spark.table(f"{database}.{table}"),
    )


def publish(snapshot: "Snapshot", database: str, tables: Iterable[str]) -> list[str]:
    """Publish ``tables`` from ``snapshot`` as ``<database>.<table>`` views, and return those created or updated."""
    spark, tables = snapshot.spark, list(tables)
    if not re.fullmatch(r"[a-z][a-z0-9_]*", database):
        raise InputRefused(
            f"{database!r} is no database name: use a small letter, then those, digits or _"
        )
    if missing := [table for table in tables if table not in snapshot]:
        raise InputRefused(f"{snapshot.root} has no {', '.join(missing)}")
    if spark.catalog.databaseExists(database) and not _is_backed_by_store(
        snapshot, database
    ):
        raise InputRefused(
            f"the database {database} exists, but does not show {snapshot.root}"
        )
    for name, comment in (
        (f"{database}_files", f"Files behind {database}"),
        (database, _database_comment(snapshot)),
    ):
        location = to_sql_literal(f"{snapshot.root}/{_DATABASES_DIR}/{name}")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} COMMENT {to_sql_literal(comment)} LOCATION {location}"
        )
    return [table for table in tables if _repoint_view(snapshot, database, table)]


def refresh_databases(snapshot: "Snapshot") -> None:
    """Update every database backed by this store in the session's catalog to ``snapshot``."""
    spark = snapshot.spark
    for database in Folder(spark, f"{snapshot.root}/{_DATABASES_DIR}").names():
        if spark.catalog.databaseExists(database) and _is_backed_by_store(
            snapshot, database
        ):
            for table in set(_list_table_names(spark, database)) & set(snapshot):
                _repoint_view(snapshot, database, table)


def _database_comment(snapshot: "Snapshot") -> str:
    return f"Playmart store {Folder(snapshot.spark, snapshot.root).uri()}"


def _is_backed_by_store(snapshot: "Snapshot", database: str) -> bool:
    return snapshot.spark.catalog.getDatabase(
        database
    ).description == _database_comment(snapshot)


def _repoint_view(snapshot: "Snapshot", database: str, table: str) -> bool:
    """Point a view at ``snapshot`` if needed. The previous external table stays registered for in-flight queries."""
    spark = snapshot.spark
    layout = snapshot.layout(table)
    folders = snapshot.folders(table)
    view = f"{database}.{table}"
    files_database = f"{database}_files"
    external_table = f"{table}_{hashlib.sha256(repr((layout.ddl, folders)).encode()).hexdigest()[:32]}"
    previous_view_ddl = (
        spark.sql(f"SHOW CREATE TABLE {view}").first()[0]
        if spark.catalog.tableExists(view)
        else ""
    )
    if external_table in previous_view_ddl:
        return False
    register_external_table(
        spark,
        f"{files_database}.{external_table}",
        layout,
        f"{snapshot.root}/{table}",
        folders,
    )
    query = f"SELECT {', '.join(layout.columns)} FROM {files_database}.{external_table}"
    spark.sql(f"{'ALTER' if previous_view_ddl else 'CREATE'} VIEW {view} AS {query}")
    for candidate in (
        _list_table_names(spark, files_database) if previous_view_ddl else ()
    ):
        if (
            re.fullmatch(rf"{table}_[0-9a-f]{{32}}", candidate)
            and candidate != external_table
            and candidate not in previous_view_ddl
        ):
            spark.sql(f"DROP TABLE {files_database}.{candidate}")
    return True


def _list_table_names(spark: SparkSession, database: str) -> list[str]:
    return [
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {database}").collect()
        if not row.isTemporary
    ]
