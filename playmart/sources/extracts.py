"""Read Parquet extracts with their declared schemas."""

from collections.abc import Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from playmart.errors import InputRefused, SchemaMismatchError
from playmart.files import Folder
from playmart.sources.model import INPUT_TABLES
from playmart.sources.store import TableStore
from playmart.sources.table import Table, Tables
from playmart.sources.views import LazyViews


def read_extract(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the Parquet file or directory at ``path`` with the schema of ``table``, ignoring undeclared columns.

    The file schema is validated first because Spark would otherwise read a missing column as nulls.
    """
    try:
        actual_types = dict(spark.read.parquet(path).dtypes)
    except AnalysisException as error:
        raise InputRefused(f"{table.name}: no readable Parquet at {path}") from error
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in table.columns.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")
    return spark.read.schema(table.ddl).parquet(path)


class Extracts(LazyViews):
    """A directory with one ``<table>.parquet`` per input table, each opened lazily."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            INPUT_TABLES,
            lambda name: read_extract(spark, *self.folders(name), INPUT_TABLES[name]),
        )
        self._path = str(path)
        self._folder = Folder(spark, self._path)

    def folders(self, table_name: str) -> list[str]:
        """Return the table's file or directory path as a single-element list."""
        return [f"{self._path}/{table_name}.parquet"]

    def __iter__(self) -> Iterator[str]:
        return (name for name in INPUT_TABLES if self._folder.has(f"{name}.parquet"))


def open_tables(spark: SparkSession, location: str | Tables) -> Tables:
    """Open a table store's latest snapshot or a directory of extracts. A mapping of DataFrames is returned as is."""
    if isinstance(location, Mapping):
        return location
    snapshot = TableStore(spark, location).snapshot()
    return snapshot if snapshot.version else Extracts(spark, location)


def register_views(spark: SparkSession, *locations: str | Tables) -> None:
    """Register the current state of each table in ``locations`` as a temporary view for ``spark.sql``."""
    for location in locations:
        for name, df in open_tables(spark, location).items():
            df.createOrReplaceTempView(name)
