import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from playmart.operators.ordering import OrderedGroups, number_rows
from tests.support import make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("size", [0, 1, 3, 500])
def test_rows_are_numbered_consecutively_across_partitions(spark, size):
    keys = [
        (key % 3, key)
        for key in random.Random(size).sample(range(-(2**61), 2**61), size)
    ]
    numbered_df = number_rows(
        make_df(spark, "a bigint, b bigint", keys), ["a", "b"], "n", after=2**40
    )
    assert collect_sorted_rows(numbered_df) == [
        (*key, n) for n, key in enumerate(sorted(keys), start=2**40 + 1)
    ]


def nearest(values):
    return next((value for value in values if value is not None), None)


@pytest.mark.usefixtures("either_ordering")
def test_lag_lead_and_row_number_match_brute_force(spark):
    choice = random.Random(3).choice
    # Group 1 spans most range partitions. Some are emptied by the filter or contain only null values.
    events = [
        (choice([1] * 12 + [0, 2, 3]), t, None if 60 < t < 170 else choice([t, None]))
        for t in range(400)
    ]
    result_df = (
        OrderedGroups.of(
            make_df(spark, "g bigint, t bigint, v bigint", events * 2), ["g"], ["t"]
        )
        .with_previous("before", F.col("v"))
        .where(F.expr("t NOT BETWEEN 200 AND 330"))
        .with_position("position")
        .with_following("after", F.col("v"))
        .rows()
    )

    expected = []
    for _, group in groupby(sorted(events), key=lambda event: event[0]):
        group = list(group)
        with_lag = [
            (*event, nearest(v for *_, v in reversed(group[:i])))
            for i, event in enumerate(group)
        ]
        filtered = [event for event in with_lag if not 200 <= event[1] <= 330]
        expected += [
            (*event, i + 1, nearest(row[2] for row in filtered[i + 1 :]))
            for i, event in enumerate(filtered)
        ]
    assert (
        collect_sorted_rows(result_df, "g", "t", "v", "before", "position", "after")
        == expected
    )
