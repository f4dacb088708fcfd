"""Click-through rate (CTR) expressions over the ``click_count`` and ``ad_rows`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def click_rate() -> Column:
    """Return clicks divided by all ad rows (not impressions), or null if there are no ad rows."""
    return F.try_divide("click_count", "ad_rows")


def smoothed_click_rate(
    prior_clicks: Column | float, prior_rows: Column | float
) -> Column:
    """Return the CTR smoothed with prior pseudo-counts."""
    return (F.col("click_count") + prior_clicks) / (F.col("ad_rows") + prior_rows)


def wilson_lower_bound(z: float = Z_95) -> Column:
    """Return the lower bound of the CTR's Wilson score interval, or 0 if there are no clicks."""
    ctr = click_rate()
    n = F.col("ad_rows").cast("double")
    center = ctr + z * z / (2 * n)
    margin = z * F.sqrt(ctr * (1 - ctr) / n + z * z / (4 * n * n))
    return F.when(ctr > 0, (center - margin) / (1 + z * z / n)).otherwise(0.0)
