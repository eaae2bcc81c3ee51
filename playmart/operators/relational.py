"""Relational helpers shared by several jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.scratch import materialize

MAX_BROADCAST_ROWS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def any_of(conditions: Iterable[Column]) -> Column:
    """Return the OR of ``conditions``, or false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the broadcast limit. Assumes narrow rows."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def spread(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` across all shuffle partitions, before a step that is expensive per row.

    Without an explicit count, Spark would coalesce partitions by size and give that step too few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def skew_join(
    left: DataFrame, right: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``left``, which may have a hot key, to ``right`` so that Spark's skew join optimization can apply.

    Spark splits a skewed join only if both sides come straight from a shuffle and no later step relies
    on its partitioning. An aggregate or another join on the same key, before or after, prevents that. So
    the join uses a key derived one-to-one from the first key column.
    """
    first, *rest = [key] if isinstance(key, str) else key
    key_type = dict(left.dtypes)[first]
    derived_key = f"{'binary' if key_type == 'string' else '~' if key_type.endswith('int') else 'array'}({first}) AS _key"
    keyed_right = right.selectExpr(
        derived_key, *(name for name in right.columns if name != first)
    )
    return (
        left.selectExpr("*", derived_key)
        .join(keyed_right, ["_key", *rest], how)
        .drop("_key")
    )


def map_ids_by_block(
    df: DataFrame, pairs: DataFrame, id_col: str, value_col: str
) -> DataFrame | None:
    """Join the bigint ``value_col`` from ``pairs``, which must be unique on ``id_col``, without shuffling ``df``.

    When nearby ids map to nearby values, as with sequential ids and their surrogate keys, up to 64 pairs fit in
    one row, at one byte each. Return ``None`` if the packed lookup table is still too large to broadcast.
    """
    grouped = pairs.dropna().groupBy(
        F.expr(f"shiftright({id_col}, 6) AS _block"),
        F.expr(f"{value_col} & -256 AS _base"),
    )
    offset_map = f"map_from_entries(collect_list(struct(int({id_col} & 63), tinyint(({value_col} & 255) - 128)))) AS _offsets"
    offset_array = "transform(sequence(0, 63), place -> try_element_at(_offsets, place)) AS _offsets"
    blocks = materialize(
        grouped.agg(F.expr(offset_map)).selectExpr("_block", "_base", offset_array)
    )
    if blocks.count() > MAX_BROADCAST_ROWS:
        return None
    joined = df.join(F.broadcast(blocks), F.expr(f"shiftright({id_col}, 6) = _block"))
    mapped = joined.selectExpr(
        *df.columns, f"_base | (_offsets[int({id_col} & 63)] + 128) AS {value_col}"
    )
    return mapped.where(f"{value_col} IS NOT NULL")


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Rows are partially aggregated before the shuffle."""
    first_row = F.min_by(F.struct(*df.columns), F.struct(*order_by))
    return df.groupBy(*key).agg(first_row.alias("_row")).select("_row.*")


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key, sorted by ``order_by``. Rows are partially aggregated before the shuffle."""
    last_row = F.max_by(F.struct(*df.columns), F.struct(*order_by))
    return df.groupBy(*key).agg(last_row.alias("_row")).select("_row.*")


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with their rank in a new column ``place``.

    Spark limits every group to ``k`` rows per task before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so no task receives an entire hot group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= k)


def anti_join_stored(
    batch: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in the much larger table ``stored``.

    The stored keys are first semi-joined with the batch. When the batch is small enough to
    broadcast, this avoids the shuffle of the stored table that a plain anti join would need.
    """
    existing_keys = skew_join(
        stored.select(*key), batch.select(*key), key, "left_semi"
    ).distinct()
    return batch.join(existing_keys, list(key), "left_anti")


def id_block(column: str) -> Column:
    """Round an integer id down to the start of its block of 64 consecutive ids."""
    return F.expr(f"{column} & -64")


def id_bitmask(column: str) -> Column:
    """Aggregate the ids of one ``id_block`` into a bigint bitmask with one bit set per id.

    As cardinality grows, fewer ids repeat within a task, so a plain ``distinct`` shuffles a growing share of
    its rows. Ids in the same block share a mask whether or not they repeat; sparse ids still take a row each.
    """
    return F.expr(f"bit_or(shiftleft(1L, int({column} & 63)))")


def find_missing_ids(df: DataFrame, reference: DataFrame, column: str) -> DataFrame:
    """Materialize and return the distinct values of ``column`` that are in ``df`` but not in ``reference``.

    Unlike the reference ids, these are usually few enough to broadcast, so joining them avoids shuffling ``df``.
    """

    def build_bitmasks(table: DataFrame, name: str) -> DataFrame:
        return (
            table.select(column)
            .dropna()
            .groupBy(id_block(column).alias("_block"))
            .agg(id_bitmask(column).alias(name))
        )

    joined = build_bitmasks(df, "_used").join(
        build_bitmasks(reference, "_known"), "_block", "left"
    )
    missing_masks = joined.selectExpr(
        "_block", "_used & ~coalesce(_known, 0L) AS _lacking"
    ).where("_lacking != 0")
    set_bits = "filter(sequence(0, 63), place -> bit_get(_lacking, place) = 1)"
    missing_ids = materialize(
        missing_masks.selectExpr(
            f"explode(transform({set_bits}, place -> _block + place)) AS {column}"
        )
    )
    return broadcast_if_small(missing_ids, missing_ids.count())


def null_safe_anti_join(
    df: DataFrame, seen: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` with no match in ``seen`` on ``columns``, using null-safe equality."""
    condition = F.expr(
        " AND ".join(f"offered.{name} <=> seen.{name}" for name in columns)
    )
    return df.alias("offered").join(
        seen.select(*columns).distinct().alias("seen"), condition, "left_anti"
    )


def flag_matches(
    df: DataFrame, keys: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add the boolean ``flag_col``, true if the row's key is in ``keys``, which must have no duplicate keys."""
    flagged_keys = keys.select(*key, F.lit(True).alias(flag_col))
    return df.join(flagged_keys, list(key), "left").select(
        *df.columns, F.col(flag_col).isNotNull().alias(flag_col)
    )


def explode_range(
    df: DataFrame, first: str, count: str, name: str, chunk: int = 10_000
) -> DataFrame:
    """Explode each row into ``count`` rows numbered from ``first``. Long ranges are split across tasks."""
    chunks = df.where(f"{count} > 0").selectExpr(
        "*", f"explode(sequence(0L, {count} - 1, {chunk})) AS _offset"
    )
    sequence_expr = (
        f"sequence({first} + _offset, {first} + least(_offset + {chunk}, {count}) - 1)"
    )
    return spread(chunks, *chunks.columns).selectExpr(
        *df.columns, f"explode({sequence_expr}) AS {name}"
    )
