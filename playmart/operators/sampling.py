"""Deterministic sampling. Results depend on the data and the seed, never on partitioning or row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.random import HASH_UPPER_BOUND, seeded_hash
from playmart.operators.ordering import OrderedGroups, number_rows
from playmart.operators.relational import skew_join, spread
from playmart.scratch import in_own_scope, materialize

ROWS_PER_SCAN_TASK = 1_000_000
"""Tables with fewer rows per core are scanned by too few tasks, so they are repartitioned before hashing."""


@in_own_scope
def sample_per_group(
    rows: DataFrame,
    key: Sequence[str],
    group: str,
    quota: Column,
    seed: int,
    margin: float = 4.0,
) -> DataFrame:
    """Sample an exact number of rows from each group without replacement, numbered in ``draw_no``.

    ``key`` uniquely identifies a row, and ``quota`` computes the sample size from the column
    ``group_size``. The rows with the lowest seeded hashes are selected, with ties broken by ``key``.

    Hashes are uniform, so a group's sample nearly always falls below a cutoff ``margin`` standard
    deviations above its expected maximum hash. Only those rows are shuffled and sorted. The rare group
    with too few candidates falls back to all its rows, so the margin affects only performance.
    """
    group_sizes = (
        rows.groupBy(group)
        .agg(F.expr("count(*) AS group_size"))
        .withColumn("_quota", quota)
    )
    cutoff = f"(_quota + {margin}D * (sqrt(_quota) + 1)) / group_size * {HASH_UPPER_BOUND} AS _cutoff"
    quotas = materialize(
        group_sizes.where("_quota > 0").selectExpr(
            group, "group_size", "_quota", cutoff
        )
    )
    row_count = quotas.selectExpr("coalesce(sum(group_size), 0)").first()[0]
    if (
        row_count
        < ROWS_PER_SCAN_TASK * rows.sparkSession.sparkContext.defaultParallelism
    ):
        rows = spread(rows, *key)

    def hash_rows(groups: DataFrame) -> DataFrame:
        return skew_join(rows, groups.drop("group_size"), group).withColumn(
            "_draw", seeded_hash(seed, *key)
        )

    candidates = materialize(hash_rows(quotas).where("_draw < _cutoff").drop("_cutoff"))
    quota_met = candidates.groupBy(group, "_quota").count().where("count >= _quota")
    under_quota = materialize(quotas.join(quota_met, group, "left_anti"))
    if not under_quota.isEmpty():
        candidates = candidates.union(
            materialize(
                hash_rows(under_quota).where("_draw >= _cutoff").drop("_cutoff")
            )
        )

    ordered = OrderedGroups.of(candidates, [group], ["_draw", *key], keep_copies=True)
    return (
        ordered.with_position("draw_no")
        .rows()
        .where("draw_no <= _quota")
        .select(*rows.columns, "draw_no")
    )


@in_own_scope
def assign_random_member(
    rows: DataFrame,
    key: str,
    members: DataFrame,
    member_key: str,
    number: str,
    seed: int,
) -> DataFrame:
    """Join each row to one uniformly chosen member, or to nulls if there are no members.

    The column ``number`` holds the member's 1-based row number, ordered by ``member_key``.
    """
    numbered_members = number_rows(members, [member_key], number)
    member_index = (
        F.try_mod(seeded_hash(seed, key), F.lit(numbered_members.count())) + 1
    )
    return rows.withColumn(number, member_index).join(numbered_members, number, "left")
