from pyspark.sql import functions as F

from playmart.operators import constraints, edits, relational
from playmart.operators.changes import apply_change_log, diff_rows
from tests.support import make_df, collect_sorted_rows


def test_first_and_last_per_key_keep_whole_rows(spark):
    df = make_df(
        spark,
        "k bigint, t bigint, v string",
        [(1, 2, None), (1, 1, "a"), (None, 5, "b")],
    )
    assert collect_sorted_rows(relational.first_per_key(df, ["k"], ["t"])) == [
        (None, 5, "b"),
        (1, 1, "a"),
    ]
    assert collect_sorted_rows(relational.last_per_key(df, ["k"], ["t"])) == [
        (None, 5, "b"),
        (1, 2, None),
    ]


def test_null_keys_match_only_in_null_safe_anti_join(spark):
    batch_df = make_df(spark, "k bigint", [(None,), (1,), (2,), (2,)])
    stored_df = make_df(spark, "k bigint", [(None,), (1,)])
    assert collect_sorted_rows(
        relational.anti_join_stored(batch_df, stored_df, ["k"])
    ) == [(None,), (2,), (2,)]
    assert collect_sorted_rows(
        relational.null_safe_anti_join(batch_df, stored_df, ["k"])
    ) == [(2,), (2,)]


def test_explode_range_returns_all_values_across_chunks(spark):
    ranges_df = make_df(spark, "first bigint, n bigint", [(10, 7), (50, 0), (90, 3)])
    exploded_df = relational.explode_range(ranges_df, "first", "n", "x", chunk=3)
    assert collect_sorted_rows(exploded_df, "x") == [
        (x,) for x in (*range(10, 17), 90, 91, 92)
    ]


def test_change_log_applies_only_latest_change_per_key(spark):
    target_df = make_df(
        spark,
        "k bigint, v string",
        [(1, "kept"), (2, "old"), (3, "gone"), (4, "revived")],
    )
    log_df = make_df(
        spark,
        "t bigint, is_delete boolean, k bigint, v string",
        [
            (2, False, 2, None),
            (1, False, 2, "stale"),
            (3, True, 3, "gone"),
            (5, False, 4, "back"),
            (4, True, 4, "revived"),
            (6, False, 5, "new"),
            (6, False, 5, "new"),
            (7, True, 6, "never there"),
            (8, False, None, "no key"),
        ],
    )
    merged_df = apply_change_log(target_df, log_df, ["k"], ["t"])
    assert collect_sorted_rows(merged_df) == [
        (1, "kept"),
        (2, None),
        (4, "back"),
        (5, "new"),
    ]
    assert collect_sorted_rows(
        apply_change_log(merged_df, log_df, ["k"], ["t"])
    ) == collect_sorted_rows(merged_df)
    changes = collect_sorted_rows(diff_rows(target_df, merged_df, ["k"]), "k", "change")
    assert changes == [(2, "updated"), (3, "deleted"), (4, "updated"), (5, "inserted")]


def test_update_reads_original_values_and_skips_rows_with_null_condition(spark):
    df = make_df(spark, "a bigint, b bigint", [(1, 2), (4, 3), (None, 5)])
    swapped_df = edits.update_where(
        df, F.expr("a < b"), {"a": F.col("b"), "b": F.col("a")}
    )
    assert collect_sorted_rows(swapped_df) == [(None, 5), (2, 1), (4, 3)]


def test_masking_does_not_duplicate_or_add_rows(spark):
    df = make_df(spark, "k bigint, v string", [(1, "a"), (2, "b")])
    keys_df = make_df(spark, "k bigint", [(1,), (1,), (9,)])
    assert collect_sorted_rows(
        edits.mask_columns(df, keys_df, "k", ["v"], "masked")
    ) == [(1, None, True), (2, "b", False)]


def test_donor_imputation_fills_only_missing_values(spark):
    df = make_df(
        spark,
        "k bigint, g bigint, v string",
        [(1, 1, "a"), (2, 1, None), (3, 1, "c"), (4, None, None)],
    )
    filled_df = edits.fill_from_donor(df, df.where("k = 1"), "k", "g", "v")
    assert collect_sorted_rows(filled_df, "k", "v", "donor_k") == [
        (1, "a", None),
        (2, "a", 1),
        (3, "c", None),
        (4, None, None),
    ]


def test_inserted_rows_get_sequential_ids_after_existing_max(spark):
    stored_df = make_df(spark, "id bigint, name string", [(40, "a")])
    incoming_df = make_df(
        spark,
        "id bigint, name string, line bigint",
        [(1, "c", 9), (1, "a", 1), (1, "b", 5), (1, "c", 2)],
    )
    inserts_df = edits.rows_to_insert(stored_df, incoming_df, ["name"], "line", "id")
    assert collect_sorted_rows(inserts_df, "id", "name", "line") == [
        (41, "c", 2),
        (42, "b", 5),
    ]


def test_delete_requires_both_key_match_and_condition(spark):
    df = make_df(spark, "k bigint, t bigint", [(1, 1), (1, 9), (2, 9), (1, None)])
    remaining_df = edits.delete_matching(
        df, make_df(spark, "k bigint", [(1,)]), "k", F.expr("t > 5")
    )
    assert collect_sorted_rows(remaining_df) == [(1, None), (1, 1), (2, 9)]


def test_nulls_pass_text_uniqueness_and_foreign_key_constraints(spark):
    texts_df = make_df(
        spark, "v string", [("",), ("    ",), ("abc",), ("\U0001f3b5" * 4,), (None,)]
    )
    violations = collect_sorted_rows(
        constraints.bad_text(texts_df, "v", 3), "violation", "text_length"
    )
    assert violations == [("blank", 0), ("blank", 4), ("too_long", 4), ("too_long", 4)]

    pairs_df = make_df(
        spark, "a string, b string", [("a", None), ("a", None), ("b", "x"), ("b", "x")]
    )
    assert collect_sorted_rows(
        constraints.find_duplicate_values(pairs_df, ["a", "b"])
    ) == [("b", "x", 2)]

    child_df = make_df(spark, "p bigint", [(None,), (1,), (9,), (9,)])
    parent_df = make_df(spark, "p bigint", [(1,), (None,)])
    assert collect_sorted_rows(
        constraints.find_orphan_ids(child_df, parent_df, "p")
    ) == [(9, 2)]
