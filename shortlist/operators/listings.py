"""Derive advertiser activity history from the daily lists of active advertisers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shortlist.functions.text import all_non_empty


def get_active_days(daily_advertisers: DataFrame) -> DataFrame:
    """Return one row per advertiser and ``list_date`` on which it was active."""
    valid = daily_advertisers.filter(all_non_empty("advertiser_id"))
    return valid.select("advertiser_id", "list_date").distinct()


def compute_active_periods(daily_advertisers: DataFrame) -> DataFrame:
    """Group each advertiser's consecutive active days into periods (gaps and islands).

    ``ended`` is ``paused`` if the advertiser returned after ``pause_days``, ``ongoing`` if it is
    on the latest list, and ``left`` otherwise. All windows are partitioned by advertiser.
    """
    by_advertiser = Window.partitionBy("advertiser_id")
    # The date minus its row number is constant across consecutive days.
    period_key = F.date_sub(
        "list_date", F.row_number().over(by_advertiser.orderBy("list_date"))
    )
    periods = (
        get_active_days(daily_advertisers)
        .withColumn("spell", period_key)
        .groupBy("advertiser_id", "spell")
        .agg(
            F.min("list_date").alias("first_day"), F.max("list_date").alias("last_day")
        )
    )
    gap_days = (
        F.datediff(F.lead("first_day").over(by_advertiser.orderBy("spell")), "last_day")
        - 1
    )
    is_current = F.col("last_day") == daily_advertisers.agg(F.max("list_date")).scalar()
    status = (
        F.when(F.col("pause_days") > 0, "paused")
        .when(is_current, "ongoing")
        .otherwise("left")
    )
    return (
        periods.withColumn("pause_days", gap_days)
        .withColumn("ended", status)
        .drop("spell")
    )
