"""Data skipping tests: the number of rows scanned for a small batch must not grow with table size."""

import pytest

from playmart.operators.skipping import MAX_RANGES, semi_join_batch
from playmart.sources.store import TableStore
from playmart.sources.table import Table
from tests.support import make_df

ROWS_PER_DAY = 30_000


def count_scanned_rows(df):
    """Execute ``df`` and return the total number of rows output by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


@pytest.fixture
def stored(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.enabled": "false"})

    def write_table(table, days):
        df = spark.range(days * ROWS_PER_DAY, numPartitions=1)
        with TableStore(spark, tmp_path / str(days)).change() as transaction:
            transaction.create(table)
            transaction.append(
                table.name,
                df.selectExpr(
                    "-id AS k", f"date_add('2025-06-01', int(id % {days})) AS day"
                ),
            )
        return transaction

    return write_table


def test_read_days_skips_other_days_in_month_partition(stored):
    table = Table("t", {"k": "bigint", "day": "date"}, dated_by="day")
    for days in (3, 30):
        counts_df = (
            stored(table, days)
            .read_days("t", {20250602, 20250701})
            .groupBy("day")
            .count()
        )
        assert counts_df.select("count").collect() == [(ROWS_PER_DAY,)]
        assert count_scanned_rows(counts_df) <= 2 * ROWS_PER_DAY


def test_semi_join_skips_data_for_small_batches_and_matches_all_keys_for_large_batches(
    spark, stored
):
    table = Table("t", {"k": "bigint", "day": "date"}, sorted_by="k")
    for days in (3, 30):
        df = stored(table, days)["t"]
        keys = [(-5,), (None,), (5 - days * ROWS_PER_DAY,)]
        matches_df = semi_join_batch(df, make_df(spark, "k bigint", keys), "k")
        assert (
            matches_df.count() == 2
            and count_scanned_rows(matches_df) <= 2 * ROWS_PER_DAY
        )
    assert (
        semi_join_batch(
            df, spark.range(MAX_RANGES + 9).selectExpr("-2 * id AS k"), "k"
        ).count()
        == MAX_RANGES + 9
    )
