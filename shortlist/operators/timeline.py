"""Point-in-time counts per serving date, for backfills that must not leak future data."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shortlist.functions.dates import DateSpan
from shortlist.operators.activity import MEASURES, count_active_events
from shortlist.operators.joins import SALT_COLUMN
from shortlist.schemas import PRODUCT_KEY


def compute_point_in_time_counts(
    events: DataFrame,
    advertisers: DataFrame,
    serving_range: DateSpan,
    trailing_days: int | None = None,
    measures: Sequence[str] = tuple(MEASURES),
) -> DataFrame:
    """For each product and serving ``date``, count the events dated before that date.

    ``trailing_days`` limits the lookback window. Events with a null date are excluded, and a
    product has no row for dates on which it has no qualifying events.

    The log is scanned once for all dates. It is aggregated to daily deltas per product, a
    running sum gives the totals after each delta, and only those totals are forward-filled up
    to the next delta. A product has at most two deltas per day, so window partitions do not
    grow with traffic volume.

    The sums reuse the partitioning of the advertiser join: one task per advertiser, with hot
    advertisers salted by product. The result keeps ``SALT_COLUMN``, so ranking by advertiser
    and salt needs no shuffle.
    """
    event_date = F.col("date")
    events = events.filter(event_date < serving_range.last)
    if trailing_days is None:
        # Collapse all events before the first serving date into one initial delta.
        events = events.withColumn(
            "date", F.greatest(event_date, F.lit(serving_range.first - timedelta(1)))
        )
    else:
        events = events.filter(
            event_date >= serving_range.first - timedelta(trailing_days)
        )
    daily_counts = count_active_events(
        events, advertisers, ["product_id", "date"], measures, slice_by=["product_id"]
    )

    delta_specs = (
        [(1, 1)] if trailing_days is None else [(1, 1), (1 + trailing_days, -1)]
    )
    deltas = [
        F.struct(
            F.date_add(event_date, offset_days).alias("since"),
            F.lit(sign).alias("sign"),
        )
        for offset_days, sign in delta_specs
    ]
    # If two deltas share a date, the first gets an empty date range and the second sums both.
    ordered_window = Window.partitionBy(*PRODUCT_KEY, SALT_COLUMN).orderBy("since")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = daily_counts.select(
        *PRODUCT_KEY, SALT_COLUMN, *measures, F.inline(F.array(*deltas))
    ).select(
        *PRODUCT_KEY,
        SALT_COLUMN,
        F.greatest("since", F.lit(serving_range.first)).alias("first"),
        F.least(
            F.date_sub(F.lead("since").over(ordered_window), 1),
            F.lit(serving_range.last),
        ).alias("last"),
        F.sum("sign").over(cumulative_window).alias("days_counted"),
        *(
            F.sum(F.col(name) * F.col("sign")).over(cumulative_window).alias(name)
            for name in measures
        ),
    )
    effective_totals = totals.filter(
        (F.col("days_counted") > 0) & (F.col("first") <= F.col("last"))
    )
    return effective_totals.select(
        *PRODUCT_KEY,
        SALT_COLUMN,
        F.explode(F.sequence("first", "last")).alias("date"),
        *measures,
    )
