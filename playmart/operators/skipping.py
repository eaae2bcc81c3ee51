"""Data skipping: read only the parts of a large sorted table that are relevant to a small batch."""

from collections.abc import Callable, Collection
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.dates import date_key
from playmart.operators.relational import MAX_BROADCAST_ROWS, skew_join

MAX_RANGES = 300
"""Above this many ranges, predicate pushdown is not worthwhile and the table is scanned in full."""


def collect_day_keys(df: DataFrame, date_col: str) -> set[int]:
    """Collect the distinct days (``yyyyMMdd``) of a date or timestamp column. One value per day keeps this small."""
    return {
        row[0] for row in df.select(date_key(date_col)).dropna().distinct().collect()
    }


def prune_by_days(df: DataFrame, column: str, days: Collection[int]) -> DataFrame:
    """Return a superset of the rows whose date or ``yyyyMMdd`` ``column`` is in ``days``."""
    if dict(df.dtypes)[column] != "date":
        return _filter_by_ranges(df, column, days, str)
    return _filter_by_ranges(
        df,
        column,
        days,
        lambda day: f"make_date({day // 10000}, {day // 100 % 100}, {day % 100})",
    )


def semi_join_batch(df: DataFrame, batch: DataFrame, *key: str) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``batch``.

    The first key column must be an integer. If the batch has few values for it, they are pushed down to the scan.
    """
    values = [
        row[0] for row in batch.select(key[0]).dropna().distinct().take(MAX_RANGES + 1)
    ]
    pruned = (
        df if len(values) > MAX_RANGES else _filter_by_ranges(df, key[0], values, str)
    )
    return skew_join(pruned, batch.select(*key).distinct(), key, "left_semi").select(
        *df.columns
    )


def prune_by_bitmap(
    df: DataFrame, batch: DataFrame, day_col: str, *id_cols: str
) -> DataFrame:
    """Return a superset of the rows whose ``day_col`` and integer ``id_cols`` are in ``batch``, without shuffling them.

    Each batch row sets one bit in its day's bitmap, as in a single-hash Bloom filter. The total number of bits
    is fixed, so a larger batch raises the false positive rate instead of growing the broadcast.
    """
    words_per_day = max(
        1, MAX_BROADCAST_ROWS // max(1, batch.select(day_col).distinct().count())
    )
    bit_index = f"int(pmod(xxhash64({', '.join(f'bigint({name})' for name in id_cols)}), {64 * words_per_day}))"
    word_index = F.expr(f"shiftright({bit_index}, 6) AS _word")
    bitmap = batch.groupBy(day_col, word_index).agg(
        F.expr(f"bit_or(shiftleft(1L, {bit_index} & 63)) AS _bits")
    )
    joined = df.select("*", word_index).join(F.broadcast(bitmap), [day_col, "_word"])
    return joined.where(f"getbit(_bits, {bit_index} & 63) = 1").select(*df.columns)


def _filter_by_ranges(
    df: DataFrame, column: str, values: Collection[int], to_sql: Callable[[int], str]
) -> DataFrame:
    """Filter with one ``BETWEEN`` predicate per run of consecutive ``values``, unless there are too many runs.

    Parquet skips pages for each range, but for a long ``IN`` list only outside its minimum and maximum.
    """
    runs = [
        [value for _, value in run]
        for _, run in groupby(enumerate(sorted(values)), lambda pair: pair[1] - pair[0])
    ]
    if len(runs) > MAX_RANGES:
        return df
    return df.where(
        " OR ".join(
            f"{column} BETWEEN {to_sql(run[0])} AND {to_sql(run[-1])}" for run in runs
        )
        or "false"
    )
