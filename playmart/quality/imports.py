"""Validate a bulk import against the source's constraints before ingestion.

Each check is independent and reports every violation, even if the row also fails other checks, so
that all errors in the import can be fixed in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import fold_case_and_padding
from playmart.operators import constraints
from playmart.operators.collation import EXACT
from playmart.operators.relational import union_all
from playmart.sources.mixed import get_mixed_column_name, select_table_rows
from playmart.sources.model import INPUT_TABLES, MAX_TEXT_LENGTH, SOURCE_TABLES
from playmart.sources.table import Table, Tables

_UNIQUE_NAME_TABLES = [table for table in SOURCE_TABLES if table.unique]


def find_missing_values(import_df: DataFrame) -> DataFrame:
    """Return one row for each null in a required column of the import."""
    tables_by_column = _tables_by_column(
        {table.name: table.not_null for table in SOURCE_TABLES}
    )
    missing_df = constraints.explode_labels(
        import_df,
        "column_name",
        {
            column: F.col("entity").isin(tables) & F.isnull(column)
            for column, tables in tables_by_column.items()
        },
    )
    return missing_df.selectExpr("row_id", "entity AS table_name", "column_name")


def bad_text(import_df: DataFrame) -> DataFrame:
    """Return one row for each text rule violation in the import's name and email columns."""
    tables_by_column = _tables_by_column(
        {table.name: table.text_columns for table in SOURCE_TABLES}
    )
    return union_all(
        constraints.bad_text(
            import_df.where(F.col("entity").isin(tables)), column, MAX_TEXT_LENGTH
        ).selectExpr(
            "row_id",
            "entity AS table_name",
            f"'{column}' AS column_name",
            "violation",
            "text_length",
        )
        for column, tables in tables_by_column.items()
    )


def find_duplicate_keys(source: Tables, import_df: DataFrame) -> DataFrame:
    """Return the primary keys that are duplicated in the combined existing and incoming rows."""

    def check_table(table: Table) -> DataFrame:
        duplicates_df = constraints.find_duplicate_values(
            _union_with_imports(source, import_df, table),
            table.key,
            *_counts_by_origin(),
        )
        key_text = F.concat_ws("|", *table.key).alias("key_text")
        return duplicates_df.select(
            _table_name_column(table), key_text, "stored_rows", "offered_rows"
        )

    return union_all(map(check_table, SOURCE_TABLES))


def find_duplicate_names(
    source: Tables, import_df: DataFrame, collation: str = EXACT
) -> DataFrame:
    """Return the names, or composite keys with a name, that would violate a unique constraint under ``collation``."""

    def check_table(table: Table) -> DataFrame:
        combined_df = _union_with_imports(source, import_df, table)
        duplicates_df = constraints.find_duplicate_values(
            combined_df, table.unique, *_counts_by_origin(), collation=collation
        )
        return duplicates_df.select(
            _table_name_column(table),
            *_unique_key_columns(table, "entity_name"),
            "stored_rows",
            "offered_rows",
        )

    return union_all(map(check_table, _UNIQUE_NAME_TABLES))


def find_collation_conflicts(source: Tables, import_df: DataFrame) -> DataFrame:
    """Return the names that would conflict under a collation that ignores case and trailing spaces."""

    def check_table(table: Table) -> DataFrame:
        combined_df = _union_with_imports(source, import_df, table).dropna(
            subset=list(table.unique)
        )
        spellings_df = combined_df.groupBy(*table.unique).count()
        normalized_df = spellings_df.withColumns(
            {name: fold_case_and_padding(name) for name in table.text_columns}
        )
        conflicts_df = constraints.find_duplicate_values(
            normalized_df, table.unique, F.sum("count").alias("rows")
        )
        return conflicts_df.select(
            _table_name_column(table),
            *_unique_key_columns(table, "folded_name"),
            F.col("rows").alias("row_count"),
            F.col("row_count").alias("spellings"),
        )

    return union_all(map(check_table, _UNIQUE_NAME_TABLES))


def find_foreign_key_violations(source: Tables, import_df: DataFrame) -> DataFrame:
    """Return the foreign key values with no matching parent in the combined existing and incoming rows."""
    combined_dfs = {
        table.name: _union_with_imports(source, import_df, table)
        for table in SOURCE_TABLES
    }
    return union_all(
        constraints.find_orphan_ids(
            combined_dfs[name], combined_dfs[parent], column, *_counts_by_origin()
        ).selectExpr(
            f"'{name}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS missing_id",
            "stored_rows",
            "offered_rows",
        )
        for name in combined_dfs
        for column, parent in INPUT_TABLES[name].parents.items()
    )


def _tables_by_column(
    columns_by_table: dict[str, Sequence[str]],
) -> dict[str, list[str]]:
    tables_by_column: dict[str, list[str]] = {}
    for table, columns in columns_by_table.items():
        for column in columns:
            tables_by_column.setdefault(get_mixed_column_name(column), []).append(table)
    return tables_by_column


def _union_with_imports(
    source: Tables, import_df: DataFrame, table: Table
) -> DataFrame:
    return _union_with_origin_flag(
        source[table.name], select_table_rows(import_df, table)
    )


def _union_with_origin_flag(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    return existing_df.selectExpr("*", "true AS is_stored").unionByName(
        incoming_df.selectExpr("*", "false AS is_stored")
    )


def _counts_by_origin() -> list[Column]:
    return [
        F.expr("count_if(is_stored) AS stored_rows"),
        F.expr("count_if(NOT is_stored) AS offered_rows"),
    ]


def _table_name_column(table: Table) -> Column:
    return F.lit(table.name).alias("table_name")


def _unique_key_columns(table: Table, name_alias: str) -> list[Column]:
    name_column, *other_columns = table.unique
    return [
        F.col(name_column).alias(name_alias),
        F.concat_ws("", *other_columns).alias("paired_with"),
    ]
