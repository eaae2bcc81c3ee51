"""Table definitions: schema, integrity constraints and storage layout."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.dates import date_key, month_key

Tables = Mapping[str, DataFrame]
"""DataFrames by table name: a directory of extracts, a store snapshot or a plain ``dict``."""

MONTH_KEY = "month_key"
"""Partition column for large date-partitioned tables: the month as the integer ``yyyyMM``."""

DAY_KEY = "day_key"
"""Partition column for frequently updated date-partitioned tables: the day as the integer ``yyyyMMdd``."""

BUCKET = "bucket"
"""Partition column for large keyed tables: the bucket ID of the row's key."""


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        name: The table name.
        columns: Spark SQL type by column name, in order.
        key: The primary key, unique and non-nullable.
        required: Additional non-nullable columns.
        unique: Columns that must be unique together, ignoring rows where any of them is null.
        parents: The referenced table for each foreign-key column.
        dated_by: A date or timestamp column used to partition the table by month. A table
            that declares a ``month_key`` column is partitioned by that column.
        sorted_by: The sort column within each file, which lets selective queries skip most of
            the file. Defaults to ``dated_by``.
        split_by: A boolean partition column.
        bucketed_by: The bucketing columns. Each bucket is stored as a partition.
        buckets: The number of buckets. If 0, it is chosen when the table is created.
        daily: Whether to partition by the day of ``dated_by`` instead of its month.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    dated_by: str | None = None
    sorted_by: str | None = None
    split_by: str | None = None
    bucketed_by: tuple[str, ...] = ()
    buckets: int = 0
    daily: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def not_null(self) -> tuple[str, ...]:
        """The names of all non-nullable columns."""
        return self.key + self.required

    @property
    def text_columns(self) -> tuple[str, ...]:
        """The names of the string columns."""
        return tuple(name for name, dtype in self.columns.items() if dtype == "string")

    @property
    def partitioning(self) -> dict[str, Column]:
        """The partition column names, in order, mapped to the expressions that compute them."""
        partition_exprs = {self.split_by: F.col(self.split_by)} if self.split_by else {}
        if self.daily:
            partition_exprs[DAY_KEY] = date_key(self.dated_by)
        elif self.dated_by or MONTH_KEY in self.columns:
            partition_exprs[MONTH_KEY] = (
                month_key(self.dated_by) if self.dated_by else F.col(MONTH_KEY)
            )
        if self.bucketed_by:
            # The hash depends on the data type, so cast to the declared types before hashing.
            hash_args = ", ".join(
                f"CAST({name} AS {self.columns[name]})" for name in self.bucketed_by
            )
            partition_exprs[BUCKET] = F.expr(f"pmod(hash({hash_args}), {self.buckets})")
        return partition_exprs

    @property
    def order(self) -> str | None:
        """The sort column within each file, if any."""
        return self.sorted_by or self.dated_by

    def date_first(self, columns: Iterable[str]) -> list[str]:
        """Return ``columns`` with ``dated_by`` first, the sort order that compresses best."""
        return sorted(columns, key=lambda name: name != self.dated_by)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema. ``LIMIT 0`` lets the optimizer eliminate joins against it."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
