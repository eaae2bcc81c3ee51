"""Merge external rows into the source, and deduplicate source rows, by name (ignoring case and trailing spaces)."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.concurrency import map_concurrently, run_concurrently
from playmart.ingest.screening import has_invalid_text, with_match_key
from playmart.operators.constraints import has_null
from playmart.operators.edits import rows_to_insert
from playmart.operators.relational import (
    any_of,
    skew_join,
    union_all,
    null_safe_anti_join,
)
from playmart.scratch import ScratchScope, materialize
from playmart.sources.mixed import select_table_rows
from playmart.sources.model import DEPENDENCY_LEVELS, IMPORT_ROWS, SOURCE_TABLES
from playmart.sources.store import Transaction, TableStore
from playmart.sources.table import Table, Tables

MERGE_QUARANTINE = Table("merge_quarantine", IMPORT_ROWS.columns)
MERGED_IDS = Table(
    "merged_ids",
    {"table_name": "string", "removed_id": "bigint", "survivor_id": "bigint"},
)


def merge_by_name(
    spark: SparkSession, import_rows: DataFrame, source: str
) -> DataFrame:
    """Insert external genres, artists, listeners, songs and playlists missing from the store at ``source``.

    The ids come from another system, so rows are matched by name, plus artist for songs and owner for playlists.
    A foreign key resolves to the first non-rejected import row with that id, falling back to the stored row.
    A row is ``rejected`` and quarantined if it has a null match key or an unresolved foreign key, or violates a
    not-null or text constraint. It is ``present`` if it matches a stored row or one with a lower ``row_id``.
    Otherwise it is ``inserted`` with its original spelling and the next available id. The merge is idempotent.

    Returns:
        Each row's ``row_id``, ``entity``, ``verdict`` and ``source_id`` (the lowest matching id in the source).
    """
    with ScratchScope() as scope, TableStore(spark, source).change() as change:
        stored = {
            table.name: change[table.name]
            for tables in DEPENDENCY_LEVELS[:2]
            for table in tables
        }
        merged: dict[str, DataFrame] = {}
        for tables in DEPENDENCY_LEVELS[:2]:
            results = map_concurrently(
                spark,
                partial(_merge_table, change, import_rows, stored, merged),
                tables,
            )
            merged |= {table.name: result for table, result in zip(tables, results)}
        verdicts = scope.keep(union_all(merged.values()).drop("offered_id"))
        change.ensure(MERGE_QUARANTINE)
        rejected = import_rows.join(
            verdicts.where("verdict = 'rejected'"), "row_id", "left_semi"
        )
        change.append(
            MERGE_QUARANTINE.name,
            null_safe_anti_join(
                rejected, change[MERGE_QUARANTINE.name], rejected.columns
            ),
        )
    return verdicts


def _merge_table(
    change: Transaction,
    import_rows: DataFrame,
    stored: Tables,
    merged: Mapping[str, DataFrame],
    table: Table,
) -> DataFrame:
    (key,) = table.key
    incoming = df = select_table_rows(import_rows, table, "row_id")
    for column, parent in table.parents.items():
        df = skew_join(
            df,
            _build_id_mapping(stored[parent], merged[parent], column),
            column,
            "left",
        )
        df = df.where(f"{column} IS NULL OR translated IS NOT NULL").drop(column)
        df = df.withColumnRenamed("translated", column)
    match_columns = [column for column in table.unique if column != "email"]
    valid = with_match_key(df, match_columns).where(
        ~has_null(["identity", *table.required])
    )
    valid = materialize(valid.where(~has_invalid_text(table).eqNullSafe(True)))

    existing = with_match_key(stored[table.name], match_columns)
    inserted = rows_to_insert(existing, valid, ["identity"], "row_id", key)
    change.append(table.name, inserted)
    id_lookup = union_all([existing, inserted]).groupBy("identity")
    id_lookup = id_lookup.agg(
        F.min(key).alias("source_id"), F.min("row_id").alias("inserted_from")
    )
    resolved = skew_join(valid.select("row_id", "identity"), id_lookup, "identity")
    verdict = "if(source_id IS NULL, 'rejected', if(row_id = inserted_from, 'inserted', 'present'))"
    columns = (
        "row_id",
        f"'{table.name}' AS entity",
        f"{verdict} AS verdict",
        "source_id",
        f"{key} AS offered_id",
    )
    return materialize(incoming.join(resolved, "row_id", "left").selectExpr(*columns))


def _build_id_mapping(stored: DataFrame, merged: DataFrame, column: str) -> DataFrame:
    """Map each valid value of the foreign key ``column`` to its source id, returned as ``translated``."""
    imported_ids = merged.dropna(subset=["offered_id", "source_id"]).withColumnRenamed(
        "offered_id", column
    )
    candidates = union_all([imported_ids, stored.select(column)]).groupBy(column)
    return candidates.agg(
        F.expr(f"coalesce(min_by(source_id, row_id), {column}) AS translated")
    )


def merge_duplicate_names(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the store at ``source`` on its unique names, ignoring case and trailing spaces.

    Duplicates merge into the row with the lowest id, and foreign keys are remapped to it. Parent tables go first,
    so merging two artists also merges their songs of the same name. Playlist entries and plays that become
    identical are deduplicated. ``merged_ids`` maps each removed id to its survivor. The merge is idempotent.

    Returns:
        Counts per ``table_name``: ``redirected`` (rows with a remapped foreign key), ``removed`` and ``row_count``.
    """
    with ScratchScope() as scope, TableStore(spark, source).change() as change:
        id_maps: dict[str, DataFrame] = {}
        remapped: dict[str, DataFrame] = {}
        for tables in DEPENDENCY_LEVELS:
            remapped |= {
                table.name: _remap_foreign_keys(change[table.name], table, id_maps)
                for table in tables
            }
            to_dedup = [table for table in tables if table.unique]
            maps = map_concurrently(
                spark,
                lambda table: _build_survivor_mapping(remapped[table.name], table),
                to_dedup,
            )
            id_maps |= {table.name: id_map for table, id_map in zip(to_dedup, maps)}

        def rewrite_table(table: Table) -> None:
            df = remapped[table.name]
            if table.unique:
                change.replace(
                    table.name,
                    df.join(
                        id_maps[table.name],
                        F.expr(f"{table.key[0]} = removed_id"),
                        "anti",
                    ),
                )
            else:
                change.replace(table.name, table.conform(df).distinct())

        change.ensure(MERGED_IDS)
        write_merged_ids = partial(
            change.append, MERGED_IDS.name, union_all(id_maps.values())
        )
        run_concurrently(
            spark,
            write_merged_ids,
            *(partial(rewrite_table, table) for table in SOURCE_TABLES),
        )
        return scope.keep(
            union_all(
                _count_merged(name, df, change[name]) for name, df in remapped.items()
            )
        )


def _remap_foreign_keys(
    df: DataFrame, table: Table, id_maps: Mapping[str, DataFrame]
) -> DataFrame:
    """Remap the foreign keys in ``df`` to the surviving ids, and flag changed rows with ``is_moved``."""
    for column, parent in table.parents.items():
        id_map = id_maps[parent].selectExpr(
            f"removed_id AS {column}", f"survivor_id AS new_{column}"
        )
        df = skew_join(df, id_map, column, "left").withColumn(
            column, F.coalesce(f"new_{column}", column)
        )
    is_remapped = any_of(F.isnotnull(f"new_{column}") for column in table.parents)
    return df.select(*table.columns, is_remapped.alias("is_moved"))


def _build_survivor_mapping(df: DataFrame, table: Table) -> DataFrame:
    (key,) = table.key
    keyed = (
        with_match_key(df, table.unique)
        .selectExpr("identity", f"{key} AS removed_id")
        .dropna()
    )
    match_groups = keyed.groupBy("identity").agg(
        F.min("removed_id").alias("survivor_id"), F.count("*").alias("size")
    )
    duplicates = skew_join(keyed, match_groups.where("size > 1"), "identity").where(
        "removed_id != survivor_id"
    )
    return materialize(
        duplicates.selectExpr(
            f"'{table.name}' AS table_name", "removed_id", "survivor_id"
        )
    )


def _count_merged(table_name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    combined = before.selectExpr("is_moved", "false AS is_after").union(
        after.selectExpr("false", "true")
    )
    return combined.selectExpr(
        f"'{table_name}' AS table_name",
        "count_if(is_moved) AS redirected",
        "count_if(NOT is_after) - count_if(is_after) AS removed",
        "count_if(is_after) AS row_count",
    )
