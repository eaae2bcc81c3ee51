"""Helpers for building small test tables and comparing results."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from playmart.sources.model import INPUT_TABLES

day = date.fromisoformat
at = datetime.fromisoformat

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(ddl, rows):
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in map(str.split, ddl.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, ddl, rows):
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def make_inputs(spark, **rows_by_table):
    """Return a DataFrame for every input table. Unspecified tables are empty."""
    return {
        name: make_df(spark, table.ddl, rows_by_table.get(name, []))
        for name, table in INPUT_TABLES.items()
    }


def write_inputs(extracts_dir, **rows_by_table):
    """Write a Parquet extract for every input table. Unspecified tables are empty."""
    extracts_dir.mkdir(exist_ok=True)
    for name, table in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(table.ddl, rows_by_table.get(name, [])),
            extracts_dir / f"{name}.parquet",
        )
    return str(extracts_dir)


def collect_rows(df, *columns):
    return [tuple(row) for row in df.select(*columns or ["*"]).collect()]


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, nulls first."""
    return sorted(
        collect_rows(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_snapshot(snapshot):
    return {name: collect_sorted_rows(snapshot[name]) for name in snapshot}


def database(extracts_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``extracts_dir``."""
    connection = duckdb.connect()
    for path in Path(extracts_dir).glob("*.parquet"):
        connection.execute(f"create view {path.stem} as from '{path}'")
    return connection


def assert_matches_sql(result, extracts_dir, sql, ordered=False):
    """Assert that the Arrow table ``result`` has the same schema and rows as the output of ``sql``."""
    with database(extracts_dir) as connection:
        connection.register("result", result)
        connection.execute(f"create table expected as {sql}")
        schemas, rows = [], []
        for name in ("result", "expected"):
            schemas.append(
                [
                    column[:2]
                    for column in connection.execute(f"describe {name}").fetchall()
                ]
            )
            rows.append(
                (list if ordered else Counter)(
                    connection.execute(f"from {name}").fetchall()
                )
            )
    assert schemas[0] == schemas[1]
    assert rows[0] == rows[1]
