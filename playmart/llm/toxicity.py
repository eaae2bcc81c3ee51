"""Score texts for toxicity using gradient-boosted trees over dense features, with isotonic calibration.

The lexicon behind the features is also learned from the labels, so it works for any language. To prevent target
leakage, the labelled texts are split into folds, and each fold's features are computed with an out-of-fold
lexicon. One fold is held out from tree training and used for calibration.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm import arrays
from playmart.llm.arrays import Batches
from playmart.llm.toxicity_features import TIERS, Lexicon, TokenizedTexts, features
from playmart.llm.words import Words
from playmart.operators.relational import broadcast_if_small
from playmart.scratch import ScratchScope, materialize

THRESHOLD = 0.3
MAX_LABELS = 200_000
MAX_TERMS = 50_000

_FOLDS = 5
_ALL_FOLDS = _FOLDS
# Smoothing pseudocount added to each term's count of clean texts, to down-weight rare terms.
_DOUBT = 3
# The best of many uninformative splits can reduce the sum of squared errors by about this much by chance. A split
# must exceed this gain or, on very small samples, explain a quarter of the variance.
_CHANCE_GAIN = 15
# Calibration is a step function, so the raw score is blended in with this weight to break ties within a step.
_TIE_BREAK = 1e-3
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Predicts ``base_rate`` for every text if ``trees`` is None."""

    base_rate: float
    lexicon: Broadcast | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` as a ``document`` struct, with a toxicity ``score`` from 0 to 1.

        The score depends only on the full ``text``; null is treated as an empty string. Other columns pass through
        unchanged regardless of their names and values, and duplicate rows are preserved. Requires no shuffle.
        """
        document = F.struct("*").alias("document")
        if self.trees is None:
            return docs.select(document, F.lit(self.base_rate).alias("score"))
        features_df = docs.select(
            document,
            _extract_features(self.lexicon, F.lit(_ALL_FOLDS)).alias("features"),
        )
        calibrated = self.calibration.transform(
            _with_raw_score(features_df, self.trees)
        )
        score = F.col("calibrated") * (1 - _TIE_BREAK) + F.col("raw") * _TIE_BREAK
        return calibrated.select("document", score.alias("score"))

    def without_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
        return self.score(docs).where(F.col("score") < threshold).select("document.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    max_terms: int = MAX_TERMS,
    trees: int = 16,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` (``doc_id``, ``text``) and 0/1 ``labels`` (``doc_id``, ``toxic``).

    At most ``max_labels`` labels are sampled by a hash of the id, and the lexicon keeps the ``max_terms``
    highest-weighted terms. Null ids and labels are ignored, a document with conflicting labels is treated as toxic,
    and examples are deduplicated before training the trees. If the training set lacks either class, the model
    always predicts the fraction of toxic examples, or 0 if there are no examples. Other columns are ignored.
    """
    spark = docs.sparkSession
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.expr("int(max(toxic) > 0) AS label"))
    )
    with ScratchScope():
        sample = materialize(
            doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
        )
        texts = docs.select("doc_id", "text").join(
            broadcast_if_small(sample, max_labels), "doc_id"
        )
        texts = texts.withColumn("key", F.xxhash64("text")).withColumn(
            "fold", F.pmod("key", _FOLDS).cast("int")
        )
        lexicon = spark.sparkContext.broadcast(vars(_learn_lexicon(texts, max_terms)))
        features_df = texts.select(
            "key",
            "fold",
            "label",
            _extract_features(lexicon, F.col("fold")).alias("features"),
        )
        examples = materialize(features_df.distinct())
        both_classes_expr = (
            "any(fold > 0 AND label = 0) AND any(fold > 0 AND label = 1)"
        )
        base_rate, has_both_classes = examples.selectExpr(
            "coalesce(avg(label), 0D)", both_classes_expr
        ).first()
        if not has_both_classes:
            return ToxicityModel(base_rate)

        # Sort the bounded sample so that the model does not depend on how the corpus is partitioned.
        train_df = materialize(
            examples.where("fold > 0").orderBy("key", "label").limit(max_labels)
        )
        gbt = GBTClassifier(
            maxIter=trees,
            maxDepth=depth,
            maxBins=128,
            stepSize=0.3,
            minInstancesPerNode=5,
            seed=0,
        )
        gbt.setMinInfoGain(
            min(_CHANCE_GAIN / train_df.count(), base_rate * (1 - base_rate))
        )
        gbt_model = gbt.fit(
            train_df.select("label", array_to_vector("features").alias("features"))
        )
        # Add the endpoints (0, 0) and (1, 1) so that a small holdout fold still gives an increasing calibration curve.
        endpoints = spark.range(0, 2, 1, 1).selectExpr(
            "double(id) AS raw", "int(id) AS label"
        )
        holdout_df = (
            _with_raw_score(examples.where("fold = 0"), gbt_model)
            .select("raw", "label")
            .union(endpoints)
        )
        calibration = IsotonicRegression(
            featuresCol="raw", predictionCol="calibrated"
        ).fit(holdout_df)
        return ToxicityModel(base_rate, lexicon, gbt_model, calibration)


def _with_raw_score(features_df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    predictions = trees.transform(
        features_df.withColumn("features", array_to_vector("features"))
    )
    return predictions.withColumn("raw", vector_to_array("probability")[1])


def _extract_features(lexicon: Broadcast, view: Column) -> Column:
    def compute_features(texts: pa.Array, views: pa.Array) -> pa.Array:
        feature_chunks = []
        for chunk in arrays.text_chunks(
            [pa.record_batch({"text": texts, "view": views})], _CHUNK_BYTES
        ):
            features_by_name = features(
                chunk["text"], Lexicon(**lexicon.value), chunk["view"].to_numpy()
            )
            matrix = np.column_stack(list(features_by_name.values()))
            feature_chunks.append(
                arrays.list_array(
                    matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
                )
            )
        return pa.chunked_array(feature_chunks, pa.list_(pa.float64())).combine_chunks()

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for a filter on the score.
    return F.arrow_udf(compute_features, "array<double>").asNondeterministic()(
        F.col("text"), view
    )


def _learn_lexicon(texts: DataFrame, max_terms: int) -> Lexicon:
    """Weight each term by the smoothed toxic rate of texts containing it: out-of-fold for each fold, then overall."""
    count_cols = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(_FOLDS)
    ]

    def count_doc_frequencies(batches: Batches) -> Batches:
        for chunk in arrays.text_chunks(batches, _CHUNK_BYTES):
            tokenized = TokenizedTexts(chunk["text"])
            bucket_ids = chunk["label"].to_numpy() * _FOLDS + chunk["fold"].to_numpy()
            for terms in (tokenized.words, tokenized.stems()):
                yield pa.record_batch(
                    [terms.vocabulary.cast(pa.string()), *_holders(terms, bucket_ids)],
                    ["term", *count_cols],
                )

    counts = texts.select("text", "label", "fold").mapInArrow(
        count_doc_frequencies, f"term string, {' int, '.join(count_cols)} int"
    )
    totals = counts.groupBy("term").agg(*(F.sum(col).alias(col) for col in count_cols))
    # Keep a term if it qualifies in any view. Selecting on all labels would leak each fold's labels into its features.
    all_toxic = F.expr(" + ".join(count_cols[_FOLDS:]))
    all_texts = F.expr(" + ".join(count_cols)) + _DOUBT
    fold_counts = [
        (F.col(f"toxic_{fold}"), F.col(f"clean_{fold}")) for fold in range(_FOLDS)
    ]
    max_weight = F.greatest(
        all_toxic / all_texts,
        *((all_toxic - pos) / (all_texts - pos - neg) for pos, neg in fold_counts),
    )
    top_terms = (
        totals.where(max_weight >= TIERS[-1])
        .orderBy(max_weight.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )

    by_fold = np.array([top_terms[col].to_numpy() for col in count_cols]).reshape(
        2, _FOLDS, len(top_terms)
    )
    overall = by_fold.sum(axis=1, keepdims=True)
    clean, toxic = np.concatenate([overall - by_fold, overall], axis=1)
    weights = toxic / (toxic + clean + _DOUBT)
    return Lexicon(
        top_terms["term"].combine_chunks().cast(pa.large_string()),
        np.where(weights >= TIERS[-1], weights, 0),
    )


def _holders(terms: Words, bucket_ids: np.ndarray) -> np.ndarray:
    """Return the document frequency of each vocabulary term per (label, fold) bucket."""
    pairs = np.sort(arrays.parent_indices(terms.offsets) << 32 | terms.ids)
    pairs = pairs[arrays.changes(pairs)]
    size = len(terms.vocabulary)
    counts = np.bincount(
        bucket_ids[pairs >> 32].astype(np.int64) * size + (pairs & 2**32 - 1),
        minlength=2 * _FOLDS * size,
    )
    return counts.astype(np.int32).reshape(2 * _FOLDS, size)
