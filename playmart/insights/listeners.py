"""Listener activation, retention and profile completeness."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.dates import (
    to_month_key,
    month_key,
    month_label,
    month_index,
    subtract_months,
)
from playmart.sources.table import MONTH_KEY
from playmart.warehouse.history import fill_unknown_profile
from playmart.warehouse.schema import UNKNOWN

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def first_plays(listener: DataFrame, play_history: DataFrame, as_of: date) -> DataFrame:
    """Return each listener's days from sign-up to first play, and from first play to the next active day."""
    sign_ups = listener.select("listener_id", "created_date")
    days = (
        play_history.where(F.col("play_date") <= as_of)
        .select("listener_id", "play_date")
        .distinct()
    )
    # Window over distinct active days rather than plays, so each partition has at most one row per calendar day.
    day_no = F.row_number().over(Window.partitionBy("listener_id").orderBy("play_date"))
    active_days = (
        days.join(sign_ups, "listener_id")
        .where("play_date >= created_date")
        .withColumn("day_no", day_no)
    )
    activity = active_days.groupBy("listener_id").agg(
        F.expr("min(play_date) AS first_play_date"),
        F.expr("min(play_date) FILTER (WHERE day_no > 1) AS return_date"),
        F.expr("count(*) AS active_days"),
    )
    return sign_ups.join(activity, "listener_id", "left").selectExpr(
        "listener_id",
        "first_play_date",
        "return_date",
        "datediff(first_play_date, created_date) AS days_to_first_play",
        "datediff(return_date, first_play_date) AS days_to_return",
        "coalesce(active_days, 0) AS active_days",
    )


def cohort_retention(
    listener: DataFrame, play_history: DataFrame, as_of: date
) -> DataFrame:
    """Return the share of each monthly sign-up cohort that was active in each month up to ``as_of``."""
    members = listener.select(
        "listener_id", F.trunc("created_date", "month").alias("joined")
    )
    plays = play_history.where(
        F.col("play_date") < subtract_months(as_of.replace(day=1), -1)
    )
    activity = (
        plays.groupBy("listener_id", month_index("play_date").alias("month"))
        .count()
        .join(members, "listener_id")
        .groupBy(
            "joined", (F.col("month") - month_index("joined")).alias("months_since")
        )
        .agg(F.expr("count(*) AS active_listeners"), F.expr("sum(count) AS play_count"))
    )
    cohorts = members.groupBy("joined", month_key("joined").alias(MONTH_KEY)).agg(
        F.expr("count(*) AS cohort_size")
    )
    cohort_age = month_index(F.lit(as_of)) - month_index("joined")
    month_spine = cohorts.where(F.col(MONTH_KEY) <= to_month_key(as_of)).withColumn(
        "months_since", F.explode(F.sequence(F.lit(0), cohort_age))
    )
    return (
        month_spine.join(activity, ["joined", "months_since"], "left")
        .fillna(0)
        .select(
            month_label(MONTH_KEY).alias("cohort"),
            "months_since",
            "cohort_size",
            "active_listeners",
            "play_count",
            F.expr("active_listeners / cohort_size AS retention"),
        )
    )


def completeness_timeline(
    listener: DataFrame, versions: DataFrame, first_month: date, num_months: int
) -> DataFrame:
    """Count incomplete and changed profiles at the start of each of ``num_months`` months.

    Listeners are counted only after sign-up. Each version is reduced to the range of snapshots in which it
    is valid, and only these ranges, not the listeners, are exploded into months.
    """
    start = F.lit(first_month.replace(day=1))

    def snapshot_index(time_expr: str) -> Column:
        return month_index(F.expr(time_expr)) - month_index(start)

    sign_ups = fill_unknown_profile(listener).selectExpr(
        "listener_id",
        "created_date AS signed_up",
        "struct(listener_name, email) AS first_profile",
    )
    first = F.greatest(
        snapshot_index("from_dt - INTERVAL 1 MINUTE") + 1,
        snapshot_index("signed_up") + 1,
        F.lit(0),
    )
    last = F.least(snapshot_index("to_dt"), F.lit(num_months - 1))
    measures = {
        "listeners": "true",
        "no_name": f"listener_name = '{UNKNOWN}'",
        "no_email": f"email = '{UNKNOWN}'",
        "changed": "struct(listener_name, email) != first_profile",
    }
    ranges = (
        versions.join(sign_ups, "listener_id")
        .withColumns({"first": first, "last": last})
        .where("first <= last")
        .groupBy("first", "last")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in measures.items()
            )
        )
    )
    snapshots = listener.sparkSession.range(0, num_months, numPartitions=1).selectExpr(
        "int(id) AS snapshot"
    )
    return (
        ranges.selectExpr("explode(sequence(first, last)) AS snapshot", *measures)
        .unionByName(snapshots, allowMissingColumns=True)
        .groupBy(F.add_months(start, F.col("snapshot")).alias("snapshot_date"))
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures))
    )


def monthly_play_quantiles(
    play_history: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate monthly quantiles of plays per active listener, with a rank error of 1 / ``accuracy``."""
    counts = play_history.groupBy(
        "listener_id", month_key("play_date").alias(MONTH_KEY)
    ).count()
    monthly = counts.groupBy(MONTH_KEY).agg(
        F.expr("count(*) AS active_listeners"),
        F.percentile_approx("count", list(QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantiles = (
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return monthly.select(
        month_label(MONTH_KEY).alias("month"), "active_listeners", *quantiles
    )
