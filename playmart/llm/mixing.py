"""Mix sources to target weights using hash thresholds, without sorting any documents.

Each document has a *rank*, a hash of its id and text. A source's target is a number of full epochs plus a
remainder, which is filled by the documents whose rank is below the source's threshold. A histogram of sizes
by source and rank prefix locates the bucket containing that threshold. Only this bucket is subdivided, until
it holds a single rank. All budgets share the same ranks, so each mix is a subset of every larger budget's mix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.frames import null_safe_join_key
from playmart.operators.ordering import number_rows
from playmart.operators.relational import broadcast_if_small, skew_join, union_all
from playmart.scratch import ScratchScope, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_RANK_BITS = 60


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("is_null", F.isnull("source"))
    weight_index = (F.col("place") - 1) % len(weights)
    numbered = number_rows(sources, ["is_null", "source"], "place")
    return numbered.select(
        "source", F.lit(list(map(float, weights)))[weight_index].alias("weight")
    )


@dataclass(frozen=True)
class SourceMix:
    """A sampling plan from ``plan_mix``: how many times each document is sampled under each budget.

    Attributes:
        quotas: One row per ``source``, with its ``source_size`` and ``quotas``. For each budget, in order, these
            give the ``target``, the full ``epochs``, and the rank ``threshold`` below which an extra copy is sampled.
    """

    quotas: DataFrame
    _sized: DataFrame
    _seed: int

    def allotments(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``targets`` and ``copies`` per planned row.

        The last two are arrays with one value per budget.
        """
        copies = F.transform(
            "quotas", lambda quota: _copy_count(quota, F.col("size") > 0)
        ).alias("copies")
        rows = skew_join(self._sized, self.quotas, "source_key")
        return rows.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            F.col("quotas.target").alias("targets"),
            copies,
        )

    def take(self, docs: DataFrame, budget_index: int = 0) -> DataFrame:
        """Return the mix for one budget: each row of ``docs`` once per sampled copy, with its columns unchanged."""
        has_words = F.col("text").rlike(WORD_PATTERN).alias("has_words")
        ranked = docs.select(
            F.struct("*").alias("document"), has_words, *_key_and_rank(self._seed)
        )
        copies = _copy_count(F.col("quotas")[budget_index], F.col("has_words")).cast(
            "int"
        )
        repeats = F.explode(F.array_repeat(F.lit(0), copies))
        return (
            skew_join(ranked, self.quotas, "source_key")
            .select("document", repeats)
            .select("document.*")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: int,
    seed: int = 0,
    bucket_bits: int = 12,
) -> SourceMix:
    """Plan mixes of ``docs`` (``doc_id``, ``source``, ``text``) with word counts proportional to source weights.

    A source's target is capped at ``max_epochs`` times its size, and the excess is redistributed to the others.
    Documents are never split, so a source can miss its target by up to half of the document at its threshold.
    The plan depends only on the rows and the seed, not on row order or partitioning.

    A null source is treated as a separate source, and a null id as a regular id. Null or blank texts have size 0
    and are never sampled; long texts are counted in full. Duplicate rows each count, but share a rank and so get
    the same number of copies. Other columns are ignored, and empty input produces an empty mix.

    Args:
        docs: The input documents.
        weights: ``source`` and ``weight``. Positive weights are summed per source; sources without one get nothing.
        budgets: The size of each mix, as a multiple of the total corpus size.
        max_epochs: The maximum number of times a document can be sampled.
        seed: The seed for the rank hash.
        bucket_bits: The number of rank bits resolved by each histogram. Does not affect the result.
    """
    if (
        not budgets
        or min(budgets) < 0
        or max_epochs < 1
        or bucket_bits < 1
        or _RANK_BITS % bucket_bits
    ):
        raise ValueError(
            f"need budgets of 0 or more, at least one epoch, and bucket_bits that divide {_RANK_BITS}"
        )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = materialize(
        docs.select("doc_id", word_count.alias("size"), *_key_and_rank(seed))
    )
    with ScratchScope() as scope:
        histogram = materialize(
            _build_rank_histogram(doc_sizes, _RANK_BITS - bucket_bits)
        )
        sources = materialize(_weighted_sources(histogram, weights, max_epochs))
        source_count, total = sources.agg(F.count("*"), F.sum("source_size")).first()
        targets = _compute_targets(
            sources,
            [_size_per_weight(sources, budget * (total or 0)) for budget in budgets],
        )
        thresholds = _compute_rank_thresholds(
            doc_sizes, histogram, targets, bucket_bits
        )
        quota = "struct(budget_no, target, epochs, coalesce(threshold, 0) AS threshold)"
        quotas = (
            targets.join(thresholds, ["source_key", "budget_no"], "left")
            .groupBy(
                "source_key",
                F.expr("substr(nullif(source_key, ''), 2) AS source"),
                "source_size",
            )
            .agg(F.expr(f"sort_array(collect_list({quota})) AS quotas"))
        )
        return SourceMix(
            broadcast_if_small(scope.keep(quotas), source_count * len(budgets)),
            doc_sizes,
            seed,
        )


def _key_and_rank(seed: int) -> list[Column]:
    digest = F.md5(F.concat_ws(":", F.lit(seed), "doc_id", "text"))
    rank = F.conv(F.substring(digest, 1, _RANK_BITS // 4), 16, 10).cast("long")
    return [null_safe_join_key("source").alias("source_key"), rank.alias("rank")]


def _copy_count(quota: Column, has_words: Column) -> Column:
    return F.when(
        has_words, quota["epochs"] + (F.col("rank") < quota["threshold"]).cast("long")
    ).otherwise(0)


def _build_rank_histogram(doc_sizes: DataFrame, shift: int) -> DataFrame:
    buckets = doc_sizes.groupBy(
        "source_key", F.shiftright("rank", shift).alias("bucket")
    )
    return buckets.agg(
        F.sum("size").alias("size"),
        F.min("rank").alias("lowest"),
        F.max("rank").alias("highest"),
    )


def _weighted_sources(
    histogram: DataFrame, weights: DataFrame, max_epochs: int
) -> DataFrame:
    sizes = histogram.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    grouped_weights = weights.where("weight > 0").groupBy(
        null_safe_join_key("source").alias("source_key")
    )
    return sizes.join(
        grouped_weights.agg(F.expr("double(sum(weight)) AS weight")),
        "source_key",
        "left",
    ).selectExpr(
        "source_key",
        "source_size",
        "coalesce(weight, 0) AS weight",
        f"source_size * {max_epochs} AS most",
    )


def _size_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the size per unit of weight by water-filling: redistribute the excess until no new source is capped."""
    level = 0.0
    while True:
        is_capped = F.col("most") <= F.col("weight") * level
        sums = (
            F.sum(F.when(is_capped, F.col("most"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        capped_size, uncapped_weight = sources.agg(*sums).first()
        if (
            not uncapped_weight
            or (next_level := (budget - (capped_size or 0)) / uncapped_weight) <= level
        ):
            return level
        level = next_level


def _compute_targets(sources: DataFrame, levels: list[float]) -> DataFrame:
    """Return each source's ``target`` per budget, and its split into full ``epochs`` and a remainder (``wanted``)."""
    per_budget = sources.select(
        "*", F.posexplode(F.lit(levels)).alias("budget_no", "level")
    )
    return per_budget.withColumn(
        "target", F.expr("least(double(most), weight * level)")
    ).selectExpr(
        "source_key",
        "source_size",
        "budget_no",
        "target",
        "floor(target + 0.5) div greatest(source_size, 1) AS epochs",
        "floor(target + 0.5) % greatest(source_size, 1) AS wanted",
    )


def _compute_rank_thresholds(
    doc_sizes: DataFrame, histogram: DataFrame, targets: DataFrame, bits: int
) -> DataFrame:
    """For each target with a nonzero remainder, return the rank ``threshold`` that best approximates the remainder."""
    searches = targets.where("wanted > 0").selectExpr(
        "source_key", "budget_no", "wanted", "0L AS parent"
    )
    resolved, shift = [], _RANK_BITS - bits
    while True:
        boundaries = materialize(
            _find_boundary_buckets(
                histogram.withColumn("parent", F.shiftright("bucket", bits)), searches
            )
        )
        resolved.append(boundaries.where("lowest = highest"))
        unresolved = boundaries.where("lowest < highest")
        searches = unresolved.selectExpr(
            "source_key", "budget_no", "wanted", "bucket AS parent"
        )
        if not (unresolved_count := searches.count()):
            break
        buckets = broadcast_if_small(
            searches.select("source_key", "parent"), unresolved_count
        )
        candidates = doc_sizes.withColumn("parent", F.shiftright("rank", shift)).join(
            buckets, buckets.columns, "left_semi"
        )
        doc_sizes = materialize(candidates.select("source_key", "rank", "size"))
        shift = shift - bits
        histogram = _build_rank_histogram(doc_sizes, shift)
    return union_all(resolved).selectExpr(
        "source_key", "budget_no", "lowest + int(2 * wanted >= size) AS threshold"
    )


def _find_boundary_buckets(histogram: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the bucket where the running total crosses each search's target, and the size still ``wanted`` from it."""
    cumulative_window = Window.partitionBy("source_key", "parent").orderBy("bucket")
    buckets = histogram.withColumn(
        "below", F.sum("size").over(cumulative_window) - F.col("size")
    )
    boundaries = buckets.join(searches, ["source_key", "parent"]).where(
        "below <= wanted AND wanted < below + size"
    )
    return boundaries.withColumn("wanted", F.expr("wanted - below"))
