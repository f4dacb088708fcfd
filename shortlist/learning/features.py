"""Point-in-time product features, with labels from the period that follows.

Models train on several cutoffs before the test period, then predict the test period from the
same features. Time is measured in logged days, so a missing week neither empties the training
labels nor lowers the baseline. No test row leaks into a feature or a training label.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions.dates import DateSpan
from shortlist.functions.rates import smoothed_click_rate
from shortlist.learning.logged_days import LoggedDays
from shortlist.operators.activity import filter_active_groups, cluster_by_product
from shortlist.operators.joins import skew_safe_join
from shortlist.schemas import PRODUCT_KEY
from shortlist.sources.scratch import materialize

# Training cutoff offsets before the test period, as multiples of its length. The first has only
# a partial label window, which allows training on a log that covers a single period.
CUTOFF_MULTIPLIERS = (0.5, 1, 2)

# Half-lives of the event weights in the decayed volumes.
HALF_LIFE_DAYS = {"fast": 2, "slow": 7}

# Prior strength, in ad rows, for shrinking an advertiser's CTR towards the market's.
MARKET_PRIOR_ROWS = 100
# Prior strengths, in clicks, for shrinking product CTR towards advertiser CTR. Models can use both.
WEAK_PRIOR_CLICKS = 2
STRONG_PRIOR_CLICKS = 10

# Fixed-point precision of the decay weights. Integer sums are exact, so products with identical
# histories get identical scores regardless of summation order.
_WEIGHT_BITS = 16
# Added before taking the logarithm of a volume that may be zero.
_VOLUME_FLOOR = 0.25
# Low event counts in a period are mostly noise. At high counts, a change indicates a trend.
_LOW_EVENT_THRESHOLD = 3
_HIGH_EVENT_THRESHOLD = 30
# An advertiser that misses this many consecutive expected events has almost certainly stopped.
_MAX_MISSED_EVENTS = 8


@dataclass(frozen=True)
class ProductHistory:
    """One row per product and cutoff, with the cutoff ``shift`` logged days before the test period.

    Each measure has its total before the cutoff, rollups prefixed with ``advertiser_`` and
    ``market_``, and the label ``next_<measure>`` for the period after the cutoff. Trended measures
    also have ``previous_<measure>`` for the calendar period before the test period, plus the
    columns required by :func:`volume_features`.
    """

    training: DataFrame
    test: DataFrame


def build_product_history(
    events: DataFrame,
    advertisers: DataFrame,
    test_period: DateSpan,
    measures: Sequence[str],
    trended: Sequence[str] = (),
) -> ProductHistory:
    """Build the rows for all cutoffs in one aggregation of ``events``, ignoring null dates.

    The first entry in ``measures`` determines which days count as logged.
    """
    logged = LoggedDays.of(events, advertisers, measures[0], test_period.first)
    # Clamp cutoffs that predate the log so that one logged day precedes them.
    max_shift = len(logged.days) - 1
    shifts = [
        0,
        *sorted(
            {
                max(1, min(int(multiplier * len(test_period)), max_shift))
                for multiplier in CUTOFF_MULTIPLIERS
            }
        ),
    ]
    events = cluster_by_product(events.filter(F.col("date") <= test_period.last))
    events = events.withColumn("age", logged.age())
    per_period = F.array(
        *(
            _product_aggregates(test_period, shift, measures, trended)
            for shift in shifts
        )
    )
    product_totals = events.groupBy(PRODUCT_KEY).agg(per_period.alias("periods"))
    products = materialize(
        filter_active_groups(product_totals, advertisers).select(
            *PRODUCT_KEY, F.inline("periods")
        ),
        "product-history",
    )
    rollup_columns = [
        *measures,
        *(f"next_{name}" for name in measures),
        *(
            f"{prefix}_{name}"
            for name in trended
            for prefix in ("last", *HALF_LIFE_DAYS)
        ),
    ]
    advertiser_sums = [
        F.sum(name).alias(f"advertiser_{name}") for name in rollup_columns
    ]
    recent_days = F.least(len(logged.days) - F.col("shift"), F.lit(len(test_period)))
    recent_days = F.greatest(recent_days, F.lit(1))
    signals = [
        signal for name in trended for signal in _start_stop_signals(name, recent_days)
    ]
    advertiser_totals = materialize(
        products.groupBy("shift", "advertiser_id").agg(*advertiser_sums, *signals),
        "advertiser-history",
    )
    market_sums = [
        F.sum(f"advertiser_{name}").alias(f"market_{name}") for name in rollup_columns
    ]
    # Broadcast the market totals, which have only one row per cutoff.
    market_totals = F.broadcast(advertiser_totals.groupBy("shift").agg(*market_sums))
    history = skew_safe_join(
        products, advertiser_totals, ["shift", "advertiser_id"]
    ).join(market_totals, "shift")
    history = history.withColumn("recent_days", recent_days)
    return ProductHistory(
        history.filter(F.col("shift") > 0), history.filter(F.col("shift") == 0)
    )


def _product_aggregates(
    test_period: DateSpan, shift: int, measures: Sequence[str], trended: Sequence[str]
) -> Column:
    """Build a product's aggregates for one cutoff. ``age`` is 1 on the logged day before it."""
    days, age = len(test_period), F.col("age") - shift
    label_days = min(shift, days) or days
    before_cutoff = age > 0
    in_label_window = age.between(1 - label_days, 0)
    in_last_period = age.between(1, days)

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    def decayed_sum(name: str, half_life: int) -> Column:
        halvings = F.least(((age - 1) / half_life).cast("int"), F.lit(_WEIGHT_BITS + 1))
        weight = F.call_function("shiftright", F.lit(2**_WEIGHT_BITS), halvings)
        return sum_if(weight * F.col(name), before_cutoff) / 2**_WEIGHT_BITS

    aggregates = {}
    for name in measures:
        aggregates[name] = sum_if(F.col(name), before_cutoff)
        aggregates[f"next_{name}"] = sum_if(F.col(name), in_label_window)
    for name in trended:
        event_age = F.when(age.between(1, 2 * days) & (F.col(name) > 0), age)
        aggregates[f"last_{name}"] = sum_if(F.col(name), in_last_period)
        aggregates[f"previous_{name}"] = sum_if(
            F.col(name), test_period.previous().contains()
        )
        aggregates[f"newest_{name}"], aggregates[f"oldest_{name}"] = F.min(
            event_age
        ), F.max(event_age)
        for decay, half_life in HALF_LIFE_DAYS.items():
            aggregates[f"{decay}_{name}"] = decayed_sum(name, half_life)
    fields = (column.alias(name) for name, column in aggregates.items())
    return F.struct(F.lit(shift).alias("shift"), *fields)


def _start_stop_signals(measure: str, days: Column) -> list[Column]:
    """Build advertiser-level aggregates that indicate whether activity just stopped or started."""
    inactive_days = F.least(F.min(f"newest_{measure}") - 1, days)
    observed_days = F.least(F.max(f"oldest_{measure}"), days)
    daily_volume = (F.sum(f"last_{measure}") + 1) / F.greatest(
        observed_days - inactive_days, F.lit(1)
    )
    return [
        F.least(inactive_days * daily_volume, F.lit(_MAX_MISSED_EVENTS)).alias(
            f"missed_{measure}"
        ),
        F.log(days / observed_days).alias(f"ramp_{measure}"),
    ]


def log_volume(volume: Column) -> Column:
    """Return the logarithm of a count, offset to handle zeros."""
    return F.log(volume + _VOLUME_FLOOR)


def baseline_volume(measure: str, decay: str = "slow") -> Column:
    """Scale a product's decayed share of a trended measure by market volume in ``recent_days``."""
    scale = (F.col(f"market_last_{measure}") + 1) / (
        F.col(f"market_{decay}_{measure}") + 1
    )
    return F.col(f"{decay}_{measure}") * scale


def market_log_change(measure: str) -> Column:
    """Return the log ratio of next to last period's market volume. Unknown at prediction time."""
    return F.log(
        (F.col(f"market_next_{measure}") + 1) / (F.col(f"market_last_{measure}") + 1)
    )


def volume_features(measure: str, *names: str) -> list[Column]:
    """Select size, trend and advertiser start/stop features that adjust :func:`baseline_volume`.

    No feature grows with volume, so forecasts stay reasonable for products far larger than any
    seen in training.
    """
    baseline = baseline_volume(measure)

    def log_ratio(recent_volume: Column, smoothing: int) -> Column:
        return F.log((recent_volume + smoothing) / (baseline + smoothing))

    features = {
        "tiny": _LOW_EVENT_THRESHOLD / (_LOW_EVENT_THRESHOLD + baseline),
        "small": _HIGH_EVENT_THRESHOLD / (_HIGH_EVENT_THRESHOLD + baseline),
        "last_days": log_ratio(baseline_volume(measure, "fast"), 1),
        "last_period": log_ratio(F.col(f"last_{measure}"), _HIGH_EVENT_THRESHOLD),
        "stopped": F.col(f"missed_{measure}"),
        "started": F.col(f"ramp_{measure}"),
    }
    return [features[name] for name in names]


def market_rate(prefix: str = "") -> Column:
    """Return the market-wide CTR before the cutoff, or in the label window with prefix ``next_``.

    Smoothing keeps the rate strictly between 0 and 1.
    """
    return (F.col(f"market_{prefix}click_count") + 0.5) / (
        F.col(f"market_{prefix}ad_rows") + 1
    )


def advertiser_rate() -> Column:
    """Return the advertiser's CTR before the cutoff, shrunk towards the market's."""
    clicks = F.col("advertiser_click_count") + MARKET_PRIOR_ROWS * market_rate()
    return clicks / (F.col("advertiser_ad_rows") + MARKET_PRIOR_ROWS)


def product_rate(prior_clicks: int = WEAK_PRIOR_CLICKS) -> Column:
    """Return the product's CTR before the cutoff, shrunk towards its advertiser's."""
    return smoothed_click_rate(prior_clicks, prior_clicks / advertiser_rate())
