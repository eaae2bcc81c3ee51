import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmart.operators.sampling import assign_random_member, sample_per_group
from tests.support import make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.usefixtures("either_ordering")
@pytest.mark.parametrize("margin", [4.0, -2.0], ids=["ample cutoff", "short cutoff"])
def test_sample_selects_lowest_hashes_per_group_regardless_of_cutoff(spark, margin):
    sizes = {1: 600, 2: 14, 3: 3, 4: 2}
    df = make_df(
        spark,
        "g bigint, i bigint",
        [(group, i) for group, size in sizes.items() for i in range(size)],
    )
    sample_df = sample_per_group(
        df, ["g", "i"], "g", F.expr("group_size div 3"), 9, margin
    )

    expected = []
    for group, size in sizes.items():
        sorted_by_hash = sorted(
            (hashlib.md5(f"9:{group}:{i}".encode()).hexdigest(), i) for i in range(size)
        )
        expected += [
            (group, rank, i)
            for rank, (_, i) in enumerate(sorted_by_hash[: size // 3], start=1)
        ]
    assert collect_sorted_rows(sample_df, "g", "draw_no", "i") == expected


def test_random_member_assignment_is_uniform_despite_id_gaps(spark):
    members_df = make_df(spark, "member bigint", [(5,), (2**50,), (6,)])
    counts = Counter(
        collect_sorted_rows(
            assign_random_member(spark.range(3000), "id", members_df, "member", "n", 1),
            "n",
            "member",
        )
    )
    assert set(counts) == {(1, 5), (2, 6), (3, 2**50)}
    assert all(900 < count < 1100 for count in counts.values())


def test_random_member_assignment_returns_nulls_without_members(spark):
    assigned_df = assign_random_member(
        spark.range(1), "id", make_df(spark, "member bigint", []), "member", "n", 1
    )
    assert collect_sorted_rows(assigned_df, "id", "n", "member") == [(0, None, None)]
