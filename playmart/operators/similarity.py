"""Exact nearest neighbours by shared group membership (Jaccard similarity)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.ordering import OrderedGroups
from playmart.operators.relational import skew_join, spread, top_per_group
from playmart.operators.salting import explode_salts, assign_salt
from playmart.scratch import materialize

SMALL_GROUP = 256
"""All pairs are enumerated only for groups up to this size, which bounds the cost per membership."""

_ROWS_SORTED_TOGETHER = 20_000


def most_similar(
    memberships: DataFrame,
    item_col: str,
    group_col: str,
    k: int,
    min_shared: int = 2,
    small_group: int = SMALL_GROUP,
) -> DataFrame:
    """Return each item's ``k`` most similar items among those it shares at least ``min_shared`` groups with.

    The columns are ``item``, ``place``, ``other``, ``shared`` and ``similarity``; ties are broken by the lower
    item id. Groups of any size contribute, but large groups are not expanded into all pairs. A few likely
    neighbours per member give each item a provisional top ``k``; further candidates are generated only if they
    could still enter it (see ``_candidate_pairs``). All candidates are scored exactly.
    """
    links = materialize(
        memberships.selectExpr(f"{item_col} AS item", f"{group_col} AS grp").distinct()
    )
    degrees = materialize(
        links.groupBy("item")
        .agg(F.expr("count(*) AS degree"))
        .where(f"degree >= {min_shared}")
    )
    links = links.join(degrees, "item")
    large_groups = materialize(
        links.groupBy("grp")
        .agg(F.expr("count(*) AS size"))
        .where(f"size > {small_group}")
    )

    def score_pairs(pairs: DataFrame) -> DataFrame:
        return (
            pairs.where(f"shared >= {min_shared}")
            .join(degrees.selectExpr("item AS a", "degree AS degree_a"), "a")
            .join(degrees.selectExpr("item AS b", "degree AS degree_b"), "b")
            .withColumn("similarity", F.expr("shared / (degree_a + degree_b - shared)"))
            .selectExpr("stack(2, a, b, b, a) AS (item, other)", "shared", "similarity")
        )

    def top_k(scored_pairs: DataFrame) -> DataFrame:
        return top_per_group(scored_pairs, ["item"], [F.desc("similarity"), "other"], k)

    pairs = _count_shared_small_groups(links.join(large_groups, "grp", "left_anti"))
    if large_groups.isEmpty():
        return top_k(score_pairs(pairs))

    large_links = materialize(
        _with_suffix_signatures(materialize(links.join(large_groups, "grp")))
    )
    eligible = large_links.where(f"reach >= {min_shared}")
    pairs = materialize(
        _sum_shared_counts(
            pairs.union(
                _sketch_neighbour_pairs(eligible, k).selectExpr(
                    "a", "b", "0L AS shared"
                )
            )
        )
    )
    provisional = materialize(
        top_k(
            score_pairs(
                _sum_shared_counts(
                    pairs.union(_shared_large_groups(pairs, large_links))
                )
            )
        )
    )

    thresholds = provisional.where(f"place = {k}").selectExpr(
        "item", "similarity AS bar", "other AS bar_holder"
    )
    candidates = _candidate_pairs(
        eligible, thresholds, k, min_shared, max(small_group, 1)
    )
    new_pairs = materialize(candidates.distinct().join(pairs, ["a", "b"], "left_anti"))
    return top_k(
        provisional.drop("place").union(
            score_pairs(
                _sum_shared_counts(_shared_large_groups(new_pairs, large_links))
            )
        )
    )


def _sum_shared_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.expr("sum(shared) AS shared"))


def _count_shared_small_groups(links: DataFrame) -> DataFrame:
    grouped = spread(links.select("grp", "item"), "grp").groupBy("grp")
    members = grouped.agg(F.expr("sort_array(collect_list(item)) AS items"))
    exploded = members.selectExpr("items", "posexplode(items) AS (index, a)")
    return _sum_shared_counts(
        exploded.selectExpr(
            "a", "explode(slice(items, index + 2, size(items))) AS b", "1L AS shared"
        )
    )


def _with_suffix_signatures(links: DataFrame) -> DataFrame:
    """Summarize each membership's suffix: the item's groups, ordered by size, from this one to the largest.

    ``reach`` is the suffix length, and ``signature_0`` and ``signature_1`` are its fingerprint. Each group also
    flips one bit of the 128-bit sketch (``sketch_0``, ``sketch_1``), so the Hamming distance between two sketches
    is a lower bound on the size of their sets' symmetric difference.
    """
    links = links.withColumns(
        {"behind": -F.col("size"), "bit": F.expr("pmod(hash(grp), 128)")}
    )
    ordered = OrderedGroups.of(
        links, ["item"], ["behind", "grp"], keep_copies=True
    ).with_position("reach")
    for word in (0, 1):
        ordered = ordered.with_running_xor(
            f"signature_{word}", F.xxhash64(F.lit(word), "grp")
        )
        ordered = ordered.with_running_xor(
            f"sketch_{word}",
            F.expr(f"shiftleft(bigint(bit div 64 = {word}), bit % 64)"),
        )
    return ordered.rows().drop("behind", "bit")


def _sketch_neighbour_pairs(links: DataFrame, k: int) -> DataFrame:
    """Pair each member of a group with about ``k`` others that have a similar sketch.

    Each group sorts its members by a different bit rotation of the sketch, so each yields different neighbours.
    """
    shift = "pmod(hash(grp, size), 63) + 1"
    rotated = F.expr(
        f"shiftleft(sketch_0 ^ sketch_1, {shift}) | shiftrightunsigned(sketch_0 ^ sketch_1, 64 - ({shift}))"
    )
    window = Window.partitionBy("grp", "salt").orderBy(rotated, "degree", "item")
    following = F.array(
        *(F.lead("item", offset + 1).over(window) for offset in range((k + 1) // 2))
    )
    members = links.select(
        "*", assign_salt("size", "item", _ROWS_SORTED_TOGETHER)
    ).withColumn("following", following)
    return _unordered(
        members.select("item", F.explode(F.array_compact("following")).alias("other"))
    )


def _candidate_pairs(
    links: DataFrame, thresholds: DataFrame, k: int, min_shared: int, rows_per_salt: int
) -> DataFrame:
    """Return a superset of the pairs that share only large groups and beat an item's top-k threshold, ``bar``.

    This is prefix filtering on a pair's smallest shared group. From that group on, both items need at least
    ``min_shared`` groups, and enough to reach the threshold, so an item's largest groups generate no candidates.
    Neighbours with the same suffix have the same suffix overlap with any item, so only those of lowest degree
    can qualify: ``k`` of them, plus one in case the item itself is among them. The sketches then give an upper
    bound on each remaining pair's overlap, which prunes pairs within the join, before they are emitted.
    """
    prefixes = (
        skew_join(links, thresholds, "item", "left")
        .fillna({"bar": 0.0})
        .where("reach / degree >= bar")
    )
    probes = spread(
        prefixes.select("*", assign_salt("size", "item", rows_per_salt)), "grp", "salt"
    )
    representatives = top_per_group(
        links, ["grp", "signature_0", "signature_1"], ["degree", "item"], k + 1
    )
    other_cols = (
        F.col(name).alias(f"their_{name}")
        for name in ("degree", "reach", "sketch_0", "sketch_1")
    )
    candidates = representatives.select(
        "grp",
        F.col("item").alias("other"),
        *other_cols,
        explode_salts("size", rows_per_salt),
    )

    hamming_distance = (
        "bit_count(sketch_0 ^ their_sketch_0) + bit_count(sketch_1 ^ their_sketch_1)"
    )
    max_shared = (
        f"least(reach, their_reach, (reach + their_reach - ({hamming_distance})) div 2)"
    )
    max_score = f"{max_shared} / (degree + their_degree - {max_shared})"
    can_qualify = f"{max_score} >= bar AND ({max_score} > bar OR other < bar_holder) AND {max_shared} >= {min_shared}"
    return _unordered(
        probes.join(candidates, ["grp", "salt"]).where(
            f"{can_qualify} AND item != other"
        )
    )


def _unordered(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("least(item, other) AS a", "greatest(item, other) AS b")


def _shared_large_groups(pairs: DataFrame, large_links: DataFrame) -> DataFrame:
    """Return one row for each large group that both items of a pair belong to.

    Only the item with fewer groups is expanded, so an item that belongs to nearly every group is
    not expanded once per pair.
    """
    counts = materialize(large_links.groupBy("item").count())
    for side in ("a", "b"):
        pairs = pairs.join(
            counts.selectExpr(f"item AS {side}", f"count AS count_{side}"), side
        )
    return (
        pairs.selectExpr(
            "a",
            "b",
            "if(count_a <= count_b, a, b) AS item",
            "if(count_a <= count_b, b, a) AS other",
        )
        .join(large_links.select("item", "grp"), "item")
        .join(
            large_links.selectExpr("item AS other", "grp"),
            ["other", "grp"],
            "left_semi",
        )
        .selectExpr("a", "b", "1L AS shared")
    )
