"""The calendar dimension."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.dates import date_key
from playmart.warehouse.schema import FIRST_DAY, LAST_DAY


def is_loadable(date_column: str) -> Column:
    """Return whether a date is within the warehouse's supported date range."""
    return F.expr(
        f"{date_column} >= DATE '{FIRST_DAY}' AND {date_column} <= DATE '{LAST_DAY}'"
    )


def build_full_calendar(spark: SparkSession) -> DataFrame:
    """Return a row for every supported date, so the dimension only needs to be written once."""
    return _build_date_rows(
        spark.sql(
            f"SELECT DATE '{FIRST_DAY}' AS first_day, DATE '{LAST_DAY}' AS last_day"
        )
    )


def build_play_calendar(play_history: DataFrame) -> DataFrame:
    """Return every date from the first to the last loadable play, with no leading or trailing empty days."""
    loadable_plays = play_history.where(is_loadable("play_date"))
    return _build_date_rows(
        loadable_plays.selectExpr(
            "min(play_date) AS first_day", "max(play_date) AS last_day"
        )
    )


def _build_date_rows(date_range: DataFrame) -> DataFrame:
    offsets = date_range.selectExpr(
        "first_day", "explode(sequence(0, datediff(last_day, first_day))) AS days"
    )
    return offsets.selectExpr("date_add(first_day, days) AS full_date").select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
    )
