"""Predict listener churn."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.scratch import ScratchScope, materialize

_FEATURES = (
    "ln(1 + silence)",
    "sqrt(silence)",
    "ln(1 + days_active_last_30)",
    "ln(1 + days_active_last_90)",
    "ln(1 + days_active)",
    "ln(1 + greatest(days_since_sign_up, 0))",
)


def predict_lapse(
    listener: DataFrame,
    play_history: DataFrame,
    first_day: date,
    last_day: date,
    max_inactive_days: int = 730,
) -> DataFrame:
    """Return, for each listener active before ``first_day``, the probability of no plays from then through ``last_day``.

    A logistic regression is trained on the period of equal length just before ``first_day``, so later plays
    do not leak into the model. They only populate ``lapsed``, the ground truth for evaluation. The inactivity
    feature is clipped at ``max_inactive_days``, since most larger values come from an incorrect clock.
    """
    period = last_day - first_day + timedelta(days=1)
    with ScratchScope() as scope:
        active_days = materialize(
            play_history.select("listener_id", "play_date").distinct()
        )
        training_df = materialize(
            _build_observations(listener, active_days, first_day - period, period)
        )
        scoring_df = _build_observations(listener, active_days, first_day, period)

        num_examples, num_lapsed = training_df.selectExpr(
            "count(*)", "count_if(lapsed)"
        ).first()
        if 0 < num_lapsed < num_examples:
            estimator = LogisticRegression(
                labelCol="label", regParam=0.001, maxIter=25, tol=1e-4
            )
            model = estimator.fit(
                _with_features(training_df, max_inactive_days).selectExpr(
                    "*", "double(lapsed) AS label"
                )
            )
            scored = model.transform(_with_features(scoring_df, max_inactive_days))
            probability = vector_to_array(F.col("probability"))[1]
        else:
            scored, probability = scoring_df, F.lit(
                (num_lapsed + 1) / (num_examples + 2)
            )
        return scope.keep(
            scored.select(
                "listener_id",
                "days_silent",
                "lapsed",
                probability.alias("lapse_probability"),
            )
        )


def _build_observations(
    listener: DataFrame, active_days: DataFrame, start: date, period: timedelta
) -> DataFrame:
    """Compute each listener's activity metrics before ``start``, and label whether they were inactive in the period."""
    days = active_days.selectExpr(
        "listener_id", f"datediff(DATE '{start}', play_date) AS ago"
    )
    activity = days.groupBy("listener_id").agg(
        F.expr("min(ago) FILTER (WHERE ago > 0) AS days_silent"),
        F.expr("count_if(ago BETWEEN 1 AND 30) AS days_active_last_30"),
        F.expr("count_if(ago BETWEEN 1 AND 90) AS days_active_last_90"),
        F.expr("count_if(ago > 0) AS days_active"),
        F.expr(f"count_if(ago <= 0 AND ago > {-period.days}) = 0 AS lapsed"),
    )
    sign_ups = listener.selectExpr(
        "listener_id", f"datediff(DATE '{start}', created_date) AS days_since_sign_up"
    )
    return activity.where("days_silent IS NOT NULL").join(sign_ups, "listener_id")


def _with_features(observations: DataFrame, max_inactive_days: int) -> DataFrame:
    clipped = observations.withColumn(
        "silence", F.least("days_silent", F.lit(max_inactive_days))
    )
    return clipped.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(_FEATURES)})"))
    )
