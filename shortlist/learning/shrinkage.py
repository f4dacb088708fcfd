"""Empirical Bayes click rates: one beta prior for all products, fitted by maximum likelihood.

The beta-binomial likelihood depends on the data only through three histograms: product counts
by number of clicks, non-clicks and impressions. An ad log of n rows has fewer than sqrt(2n)
distinct values in each, so one Spark aggregation makes the data small enough to run the
optimization on the driver.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.functions.rates import smoothed_click_rate
from shortlist.learning.results import FitResult
from shortlist.schemas import PRODUCT_KEY
from shortlist.sources.scratch import materialize

MIN_PARAMETER = 1e-3
MAX_PARAMETER = 1e6

# Factors of a rising factorial beyond this many are approximated with Stirling's series.
_EXACT_FACTORS = 64
_GRID_POINTS = 28
_TOLERANCE = 1e-11
_MAX_STEPS = 200


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior over click rates, with its log likelihood and convergence status."""

    alpha: float
    beta: float
    log_likelihood: float
    converged: bool


class _LogRisingFactorials:
    """The sum over products of log(x (x + 1) ... (x + n - 1)), given a histogram of n."""

    def __init__(self, values: np.ndarray, products: np.ndarray) -> None:
        self._steps = np.arange(_EXACT_FACTORS)
        self._reaching = np.array(
            [products[values > step].sum() for step in self._steps], float
        )
        has_tail = values > _EXACT_FACTORS
        self._rest = values[has_tail] - _EXACT_FACTORS
        self._products = products[has_tail]

    def value(self, x: float) -> float:
        low = x + _EXACT_FACTORS
        high = low + self._rest
        tail = (
            (low - 0.5) * np.log1p(self._rest / low)
            + self._rest * (np.log(high) - 1)
            + (1 / high - 1 / low) / 12
            - (high**-3.0 - low**-3.0) / 360
        )
        return float(self._reaching @ np.log(x + self._steps) + self._products @ tail)

    def slope(self, x: float) -> float:
        low = x + _EXACT_FACTORS
        high = low + self._rest
        tail = (
            np.log1p(self._rest / low)
            - (1 / high - 1 / low) / 2
            - (high**-2.0 - low**-2.0) / 12
            + (high**-4.0 - low**-4.0) / 120
        )
        return float(self._reaching @ (1 / (x + self._steps)) + self._products @ tail)


def _find_maximum(
    derivative: Callable[[float], float], low: float, high: float
) -> tuple[float, bool]:
    """Return a function's argmax in ``[low, high]`` and whether the search converged.

    Finds the root of ``derivative`` by false position with the Illinois correction, on a log scale.
    """
    grad_low = low * derivative(low)
    grad_high = high * derivative(high)
    if grad_low <= 0 or grad_high >= 0:
        return (low if grad_low <= 0 else high), True
    moved_low = None
    for _ in range(_MAX_STEPS):
        x = low * (high / low) ** (grad_low / (grad_low - grad_high))
        grad_x = x * derivative(x)
        if grad_x == 0 or high / low - 1 < _TOLERANCE:
            return x, True
        if grad_x > 0:
            low = x
            grad_low = grad_x
            grad_high = grad_high / 2 if moved_low is True else grad_high
        else:
            high = x
            grad_high = grad_x
            grad_low = grad_low / 2 if moved_low is False else grad_low
        moved_low = grad_x > 0
    return x, False


def _maximize_likelihood(
    clicks: _LogRisingFactorials,
    non_clicks: _LogRisingFactorials,
    impressions: _LogRisingFactorials,
) -> BetaPrior:
    """Maximize the profile likelihood over beta, using a grid search to avoid local maxima."""

    def fit_alpha(beta: float) -> BetaPrior:
        alpha, converged = _find_maximum(
            lambda a: clicks.slope(a) - impressions.slope(a + beta),
            MIN_PARAMETER,
            MAX_PARAMETER,
        )
        log_lik = (
            clicks.value(alpha)
            + non_clicks.value(beta)
            - impressions.value(alpha + beta)
        )
        return BetaPrior(alpha, beta, log_lik, converged)

    grid = np.geomspace(MIN_PARAMETER, MAX_PARAMETER, _GRID_POINTS).tolist()
    best_idx = int(np.argmax([fit_alpha(beta).log_likelihood for beta in grid]))
    beta, converged = _find_maximum(
        lambda b: non_clicks.slope(b) - impressions.slope(fit_alpha(b).alpha + b),
        grid[max(best_idx - 1, 0)],
        grid[min(best_idx + 1, _GRID_POINTS - 1)],
    )
    prior = fit_alpha(beta)
    return BetaPrior(
        prior.alpha, beta, prior.log_likelihood, prior.converged and converged
    )


def fit_prior(counts: DataFrame) -> BetaPrior:
    """Fit the beta prior that maximizes the likelihood of ``click_count`` given ``ad_rows``.

    The log likelihood omits the binomial coefficients, which do not depend on the prior.
    """
    clicks = F.col("click_count")
    impressions = F.col("ad_rows")
    histograms = (
        counts.select(
            F.posexplode(F.array(clicks, impressions - clicks, impressions)).alias(
                "kind", "value"
            )
        )
        .groupBy("kind", "value")
        .count()
        .toArrow()
        .sort_by("value")
    )
    kinds, values, product_counts = (column.to_numpy() for column in histograms.columns)
    return _maximize_likelihood(
        *(
            _LogRisingFactorials(values[kinds == n], product_counts[kinds == n])
            for n in range(3)
        )
    )


def shrink_click_rates(counts: DataFrame) -> FitResult:
    """Shrink advertised products' click rates towards the prior, more so with fewer impressions."""
    advertised = counts.filter(F.col("ad_rows") > 0).select(
        *PRODUCT_KEY, "ad_rows", "click_count"
    )
    advertised = materialize(advertised, "product-counts")
    prior = fit_prior(advertised)
    smoothed_rates = advertised.withColumns(
        {
            "alpha": F.lit(prior.alpha),
            "beta": F.lit(prior.beta),
            "smoothed_ctr": smoothed_click_rate(prior.alpha, prior.alpha + prior.beta),
        }
    )
    return FitResult(smoothed_rates, asdict(prior))
