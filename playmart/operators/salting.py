"""Salt hot join keys to distribute them across tasks in proportion to their row counts.

Spark splits a skewed join automatically when it reads two plain shuffles, detecting skew by size in bytes.
Salting covers the other cases: a side that is partitioned once and joined many times, and joins
whose output is far larger than their input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def assign_salt(count_col: str, hash_col: str, rows_per_salt: int) -> Column:
    """Return the ``salt`` for a row on the skewed side of a join. ``count_col`` holds the row count of its key."""
    return F.expr(
        f"pmod(xxhash64({hash_col}), {count_col} div {rows_per_salt} + 1) AS salt"
    )


def explode_salts(count_col: str, rows_per_salt: int) -> Column:
    """Replicate a row on the non-skewed side once per ``salt`` of its key. Most keys have only one salt."""
    return F.expr(f"explode(sequence(0L, {count_col} div {rows_per_salt})) AS salt")
