"""Inputs that contain rows for multiple tables: the bulk import and the catalog edit log.

``entity`` identifies a row's target table. ``entity_name`` and ``entity_date`` map to that
table's name and date columns, and columns outside its schema are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.sources.table import Table


def get_mixed_column_name(column: str) -> str:
    """Return the mixed input column name that corresponds to a table's ``column``."""
    suffix = column.rpartition("_")[2]
    return f"entity_{suffix}" if suffix in ("name", "date") else column


def select_table_rows(
    mixed_df: DataFrame, table: Table, *extra_columns: str
) -> DataFrame:
    """Return the rows for ``table``, selecting ``extra_columns`` followed by the table's columns."""
    table_columns = (
        f"{get_mixed_column_name(column)} AS {column}" for column in table.columns
    )
    return mixed_df.where(F.col("entity") == table.name).selectExpr(
        *extra_columns, *table_columns
    )
