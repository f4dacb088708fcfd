"""Fit a model on a data folder and save the results."""

from collections.abc import Callable

from shortlist.functions.dates import DateSpan
from shortlist.learning.day_effects import fit_day_effects
from shortlist.learning.predictions import (
    forecast_views,
    rank_by_expected_clicks,
    predict_clicks,
)
from shortlist.learning.results import FitResult
from shortlist.learning.segments import segment_advertisers
from shortlist.learning.shrinkage import shrink_click_rates
from shortlist.operators.activity import active_product_counts
from shortlist.sources.inputs import Inputs


def _fit_shrinkage(data: Inputs, days: DateSpan) -> FitResult:
    ads = data.ads.filter(days.contains())
    return shrink_click_rates(active_product_counts(data.advertisers, ads))


def _fit_segments(data: Inputs, days: DateSpan) -> FitResult:
    ads = data.ads.filter(days.contains())
    views = data.views.filter(days.contains())
    return segment_advertisers(ads, views, data.advertisers)


# The first three models describe the given date range. The others predict it from earlier data.
MODELS: dict[str, Callable[[Inputs, DateSpan], FitResult]] = {
    "shrinkage": _fit_shrinkage,
    "segments": _fit_segments,
    "day-effects": lambda data, days: fit_day_effects(data.ads, data.advertisers, days),
    "clicks": lambda data, days: predict_clicks(data.ads, data.advertisers, days),
    "views": lambda data, days: forecast_views(data.views, data.advertisers, days),
    "lists": lambda data, days: rank_by_expected_clicks(
        data.ads, data.views, data.advertisers, days
    ),
}


def fit_and_save(model: str, inputs: Inputs, days: DateSpan, folder: str) -> FitResult:
    """Fit one of ``MODELS`` and write its ``rows`` and fit artifacts to a new folder."""
    result = MODELS[model](inputs, days)
    result.rows.write.parquet(f"{folder}/rows")
    result.save_findings(folder)
    return result
