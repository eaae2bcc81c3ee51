"""Row numbering and ordered window operations that avoid sending a large group to a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playmart.scratch import materialize

MAX_WINDOW_ROWS = 200_000
"""Maximum group size handled by a regular window function."""

_SLICE = "_slice"
_TICK = "_tick"


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Number rows consecutively from ``after + 1``, sorted by ``order_by``, which must have no ties."""
    return KeySequence(output_col, after).issue(df, order_by)


@dataclass
class KeySequence:
    """Generates consecutive keys for the column ``name``. ``last`` is the highest key issued so far."""

    name: str
    last: int = 0

    def issue(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Assign the next keys to ``df``, sorted by ``order_by``, which must have no ties.

        Rows are range-partitioned, sorted and numbered within each partition. Each partition's offset
        is then derived from the row counts (one per partition). The result doesn't depend on the input
        partitioning or on the range boundaries.
        """
        sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        id_cols = {
            _SLICE: F.spark_partition_id(),
            _TICK: F.monotonically_increasing_id(),
        }
        indexed = materialize(sorted_df.withColumns(id_cols))
        partition_stats = sorted(
            indexed.groupBy(_SLICE).agg(F.min(_TICK), F.count("*")).collect()
        )

        offsets = [0] * (partition_stats[-1][_SLICE] + 1 if partition_stats else 1)
        for partition_id, min_id, row_count in partition_stats:
            offsets[partition_id] = self.last + 1 - min_id
            self.last += row_count
        offset_expr = (
            f"array({', '.join(f'{offset}L' for offset in offsets)})[{_SLICE}]"
        )
        return indexed.selectExpr(
            *df.columns, f"{_TICK} + {offset_expr} AS {self.name}"
        )


def highest(df: DataFrame, column: str) -> int:
    """Return the maximum value of ``column``, or 0 if there are no rows."""
    return df.agg(F.max(column)).first()[0] or 0


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-tolerant window operations over ordered groups of events.

    If any group is too large for a regular window, all rows are range-partitioned by group and sort
    order. Windows then run per partition, and state is carried across partition boundaries through
    a table with at most one row per partition.
    """

    _rows: DataFrame
    _group: Sequence[str]
    _order: Sequence[str]

    @classmethod
    def of(
        cls,
        events: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        keep_copies: bool = False,
    ) -> Self:
        """Partition ``events``, deduplicating them by default. Only exact duplicates may tie in ``order_by``."""
        fits_window = (
            highest(events.groupBy(*group_by).count(), "count") <= MAX_WINDOW_ROWS
        )
        df = events.repartition(*group_by) if fits_window else events
        if not keep_copies:
            df = df.distinct()
        if not fits_window:
            df = materialize(
                df.repartitionByRange(*group_by, *order_by).withColumn(
                    _SLICE, F.spark_partition_id()
                )
            )
        return cls(df, group_by, order_by)

    def rows(self) -> DataFrame:
        """Return the events with the columns added so far."""
        return self._rows.drop(_SLICE)

    def where(self, condition: Column) -> Self:
        """Filter the events. Subsequent operations see only the matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def with_previous(self, name: str, value: Column) -> Self:
        """Add the last non-null ``value`` among the group's preceding events."""
        return self._with_nearest(name, value, F.asc, F.max_by)

    def with_following(self, name: str, value: Column) -> Self:
        """Add the first non-null ``value`` among the group's following events."""
        return self._with_nearest(name, value, F.desc, F.min_by)

    def with_position(self, name: str) -> Self:
        """Add the event's 1-based row number within its group."""
        window = Window.partitionBy(*self._part).orderBy(*self._order)
        df = self._rows.withColumn(name, F.row_number().over(window).cast("bigint"))
        if self._is_sliced:
            with_carry = self._carry(df, F.count("*"), F.sum("_carry"), F.asc)
            df = with_carry.withColumn(
                name, F.col(name) + F.coalesce("_carry", F.lit(0))
            ).drop("_carry")
        return replace(self, _rows=df)

    def with_running_xor(self, name: str, value: Column) -> Self:
        """Add the cumulative XOR of ``value`` within the group, including the current event."""
        window = (
            Window.partitionBy(*self._part)
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        df = self._rows.withColumn(name, F.bit_xor(value).over(window))
        if self._is_sliced:
            with_carry = self._carry(df, F.bit_xor(value), F.bit_xor("_carry"), F.asc)
            df = with_carry.withColumn(
                name, F.expr(f"{name} ^ coalesce(_carry, 0)")
            ).drop("_carry")
        return replace(self, _rows=df)

    @property
    def _is_sliced(self) -> bool:
        return _SLICE in self._rows.columns

    @property
    def _part(self) -> list[str]:
        return [*self._group, _SLICE] if self._is_sliced else list(self._group)

    def _with_nearest(
        self, name: str, value: Column, direction: Callable, boundary_agg: Callable
    ) -> Self:
        window = _rows_before(self._part, map(direction, self._order))
        df = self._rows.withColumn(name, F.last(value, ignorenulls=True).over(window))
        if self._is_sliced:
            boundary_value = boundary_agg(
                value, F.when(value.isNotNull(), F.struct(*self._order))
            )
            with_carry = self._carry(
                df, boundary_value, F.last("_carry", ignorenulls=True), direction
            )
            df = with_carry.withColumn(name, F.coalesce(name, "_carry")).drop("_carry")
        return replace(self, _rows=df)

    def _carry(
        self, df: DataFrame, partial_agg: Column, merge_agg: Column, direction: Callable
    ) -> DataFrame:
        """Add ``_carry``, the group's aggregate over the partitions that precede the row's own in ``direction``.

        Only a group that spans a partition boundary gets a value, which bounds the broadcast size by the
        number of partitions.
        """
        partials = self._rows.groupBy(*self._part).agg(partial_agg.alias("_carry"))
        window = _rows_before(self._group, [direction(_SLICE)])
        carry_values = partials.withColumn("_carry", merge_agg.over(window)).where(
            "_carry IS NOT NULL"
        )
        return df.join(F.broadcast(materialize(carry_values)), self._part, "left")


def _rows_before(partition_by: Sequence[str], order_by: Sequence[Column]) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
