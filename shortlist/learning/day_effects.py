"""Product click-through rates adjusted for day effects.

A row's expected clicks are its product's rate times its day's factor. Given the factors, each
rate has a closed form in the product's own rows, so only the factors are optimized, using
Newton's method on the Poisson likelihood. Each iteration is one aggregation over one row per
clicked product, and only a days-by-days matrix is shuffled or collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortlist.functions.dates import DateSpan
from shortlist.learning.results import FitResult
from shortlist.operators.activity import (
    AD_MEASURES,
    filter_active_groups,
    union_events,
    cluster_by_product,
)
from shortlist.operators.merges import sum_by
from shortlist.schemas import PRODUCT_KEY
from shortlist.sources.scratch import materialize

_DAILY_COUNT_COLUMNS = ["rows_by_day", "clicks_by_day"]
# Maximum change in a factor's logarithm per Newton step.
_MAX_STEP = 2.0


@dataclass(frozen=True)
class DayEffects(FitResult):
    """Adjusted rates per product, and ``factors`` with one row per date that has ad rows."""

    factors: DataFrame

    def save_findings(self, folder: str) -> None:
        """Write the ``factors`` table alongside the report."""
        self.factors.write.parquet(f"{folder}/factors")
        super().save_findings(folder)


def _exposure(factors: np.ndarray) -> Column:
    """Return the sum of a product's daily ad row counts, weighted by the day factors."""
    weighted = F.zip_with(
        "rows_by_day", F.lit(factors), lambda count, factor: count * factor
    )
    return F.aggregate(weighted, F.lit(0.0), lambda acc, x: acc + x)


def _click_share_matrix(products: DataFrame, factors: np.ndarray) -> np.ndarray:
    """Sum clicks * s * s' over products, where s is a product's expected click share per day.

    The row sums are the expected clicks per day, and the entries determine the Hessian.
    """
    sums = ", ".join(
        f"sum(weight * rows * rows_by_day[{day}])" for day in range(len(factors))
    )
    by_day = (
        products.filter(F.col("click_count") > 0)
        .withColumn("weight", F.col("click_count") / _exposure(factors) ** 2)
        .select("*", F.posexplode("rows_by_day").alias("day", "rows"))
        .filter(F.col("rows") > 0)
        .groupBy("day")
        .agg(F.expr(f"array({sums})"))
    )
    matrix = np.zeros((len(factors), len(factors)))
    for day, values in by_day.collect():
        matrix[day] = values
    return matrix * np.outer(factors, factors)


def _fit_factors(
    products: DataFrame,
    ad_rows: np.ndarray,
    clicks: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> tuple[np.ndarray, dict]:
    """Fit day factors, up to scale, so that expected clicks match observed clicks on each day."""
    has_clicks = clicks > 0
    if not has_clicks.any():
        return np.ones(len(ad_rows)), {
            "converged": True,
            "passes": 0,
            "max_relative_error": 0.0,
        }

    factors = np.divide(clicks, ad_rows, out=np.zeros(len(ad_rows)), where=has_clicks)
    step = np.zeros(len(ad_rows))
    residual_norm = np.inf
    error = np.inf
    passes = 0
    while error > tolerance and passes < max_passes:
        passes += 1
        shares = _click_share_matrix(products, factors * np.exp(step))[
            np.ix_(has_clicks, has_clicks)
        ]
        expected = shares.sum(axis=1)
        residual = 1 - expected / clicks[has_clicks]
        if np.linalg.norm(residual) >= residual_norm:
            step /= 2
            continue
        factors = factors * np.exp(step)
        residual_norm = np.linalg.norm(residual)
        error = float(np.abs(residual).max())
        # The fit is scale-invariant, so the system is singular: take the minimum-norm step.
        curvature = (np.diag(expected) - shares) / clicks[has_clicks, None]
        step[has_clicks] = np.linalg.lstsq(curvature, residual, rcond=1e-12)[0]
        step *= _MAX_STEP / max(np.abs(step).max(), _MAX_STEP)
    return factors, {
        "converged": error <= tolerance,
        "passes": passes,
        "max_relative_error": error,
    }


def fit_day_effects(
    ads: DataFrame,
    advertisers: DataFrame,
    date_range: DateSpan,
    tolerance: float = 1e-10,
    max_passes: int = 60,
) -> DayEffects:
    """Fit product rates and shared day factors to the ad rows in ``date_range``.

    Expected and observed click totals match for every product and every day. Factors are
    normalized to a mean of 1 over all rows.
    """
    events = cluster_by_product(union_events(ads).filter(date_range.contains()))
    day_filters = [F.col("date") == day for day in date_range.days()]
    has_clicks = F.col("click_count") > 0
    per_product = events.groupBy(PRODUCT_KEY).agg(
        *(F.sum(name).alias(name) for name in AD_MEASURES),
        F.array(*map(F.count_if, day_filters)).alias("rows_by_day"),
        F.array(*(F.count_if(has_clicks & is_day) for is_day in day_filters)).alias(
            "clicks_by_day"
        ),
    )
    products = materialize(
        filter_active_groups(per_product, advertisers), "product-days"
    )
    daily_counts = products.select(F.posexplode(F.arrays_zip(*_DAILY_COUNT_COLUMNS)))
    ad_rows, clicks = np.zeros((2, len(date_range)))
    for day, *totals in sum_by(
        daily_counts.select("pos", "col.*"), ["pos"], _DAILY_COUNT_COLUMNS
    ).collect():
        ad_rows[day], clicks[day] = totals

    factors, report = _fit_factors(products, ad_rows, clicks, tolerance, max_passes)
    if ad_rows.any():
        factors *= ad_rows.sum() / (ad_rows @ factors)

    adjusted_ctr = F.when(
        has_clicks, F.col("click_count") / _exposure(factors)
    ).otherwise(0.0)
    factor_table = pa.table({"date": date_range.days(), "factor": factors}).filter(
        ad_rows > 0
    )
    return DayEffects(
        rows=products.select(
            *PRODUCT_KEY, *AD_MEASURES, adjusted_ctr.alias("adjusted_ctr")
        ),
        report=report,
        factors=ads.sparkSession.createDataFrame(factor_table),
    )
