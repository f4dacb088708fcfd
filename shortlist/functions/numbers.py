"""Parsing and rounding of scores."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from shortlist.schemas import METRIC_DECIMALS

# Match decimal numbers only. Spark's cast would also accept '3d', 'NaN' and hexadecimal floats.
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Veltkamp splitting constant: splits a double into two parts of at most 26 significant bits.
_SPLITTER = 2.0**27 + 1
# 10**11 is the largest power of ten with at most 26 significant bits.
_MAX_DECIMALS = 11


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def parse_score(text: Column) -> Column:
    """Trim spaces and cast to double, returning null unless the value is a finite decimal number."""
    trimmed = F.trim(text)
    value = trimmed.try_cast("double")
    return F.when(
        trimmed.rlike(_DECIMAL_PATTERN), F.when(F.abs(value) < math.inf, value)
    )


def round_metric(value: Column, decimals: int = METRIC_DECIMALS) -> Column:
    """Round a double's exact binary value half to even, matching Python's ``round``.

    Spark's ``round`` and ``bround`` use the shortest decimal representation, so they treat
    0.003125 as a tie even though the double is slightly larger, and ``format_number`` rounds
    5e-06 to 0. This function computes the exact rounding error of the scaling multiplication
    (Dekker, 1971) and uses it to break apparent ties.
    """
    if not 0 <= decimals <= _MAX_DECIMALS:
        raise ValueError(
            f"decimals must be between 0 and {_MAX_DECIMALS}, not {decimals}"
        )
    scale = 10.0**decimals
    # At or above this magnitude, adjacent doubles are at least 10**-decimals apart.
    no_rounding_threshold = 2.0 ** math.ceil(52 - math.log2(scale))

    scaled = value * scale
    high = value * _SPLITTER - (value * _SPLITTER - value)
    error = (high * scale - scaled) + (value - high) * scale
    nearest = F.rint(scaled)
    return (
        F.when(F.abs(value) >= no_rounding_threshold, value)
        .when(
            (F.abs(scaled - nearest) == 0.5) & (error != 0),
            (scaled + F.signum(error) / 2) / scale,
        )
        .otherwise(nearest / scale)
    )
