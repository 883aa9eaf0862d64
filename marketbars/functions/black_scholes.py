"""Implied volatility under Black-Scholes without interest or dividends.

Spark has no normal CDF, so root finding runs in NumPy over Arrow batches.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketbars.functions.normal import normal_cdf

MIN_VOLATILITY = 0.01
MAX_VOLATILITY = 5.0
# Volatility cannot be inferred from a price with less than half a cent of time value.
MIN_TIME_VALUE = 0.005

_TOLERANCE = 1e-12
_MAX_STEPS = 200


def _time_value_and_slope(
    ratio: np.ndarray, total_vol: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the value of a call with spot ``ratio`` <= 1 and strike 1, and its derivative.

    The derivative is with respect to ``total_vol``, which is volatility * sqrt(years).
    """
    d1 = np.log(ratio) / total_vol + total_vol / 2
    value = ratio * normal_cdf(d1) - normal_cdf(d1 - total_vol)
    return value, ratio * np.exp(-d1 * d1 / 2) / math.sqrt(2 * math.pi)


def _solve_volatility(
    ratio: np.ndarray, target: np.ndarray, years: np.ndarray
) -> np.ndarray:
    """Solve for volatility with Newton's method on the log value, using bisection when a step leaves the bracket."""
    sqrt_years = np.sqrt(years)
    low = MIN_VOLATILITY * sqrt_years
    high = MAX_VOLATILITY * sqrt_years
    active_idx = np.flatnonzero(
        (_time_value_and_slope(ratio, low)[0] <= target)
        & (target <= _time_value_and_slope(ratio, high)[0])
    )
    total_vol = np.full(len(ratio), np.nan)
    total_vol[active_idx] = np.sqrt(low[active_idx] * high[active_idx])
    for _ in range(_MAX_STEPS):
        if not len(active_idx):
            break
        guess = total_vol[active_idx]
        value, slope = _time_value_and_slope(ratio[active_idx], guess)
        too_low = value < target[active_idx]
        low[active_idx[too_low]], high[active_idx[~too_low]] = (
            guess[too_low],
            guess[~too_low],
        )
        newton_guess = guess - np.log(value / target[active_idx]) * value / slope
        in_bracket = (low[active_idx] <= newton_guess) & (
            newton_guess <= high[active_idx]
        )
        total_vol[active_idx] = np.where(
            in_bracket, newton_guess, (low[active_idx] + high[active_idx]) / 2
        )
        active_idx = active_idx[
            np.abs(total_vol[active_idx] - guess) > _TOLERANCE * guess
        ]
    return total_vol / sqrt_years


def _solve_batch(ratio: pa.Array, target: pa.Array, years: pa.Array) -> pa.Array:
    with np.errstate(all="ignore"):
        volatility = _solve_volatility(
            *(
                values.to_numpy(zero_copy_only=False)
                for values in (ratio, target, years)
            )
        )
    return pa.array(volatility, mask=np.isnan(volatility))


def implied_volatility(
    price: Column, spot: Column, strike: Column, years: Column, is_call: Column
) -> Column:
    """Return the annualised implied volatility of a European option, or null if no solution is within bounds.

    By put-call parity and symmetry, the time value of any option equals that of a call on the lesser of spot
    and strike, struck at the greater, so one formula covers all four cases.
    """
    intrinsic = F.greatest(
        F.when(is_call, spot - strike).otherwise(strike - spot), F.lit(0.0)
    )
    time_value = F.when(price - intrinsic >= MIN_TIME_VALUE, price - intrinsic)
    scale = F.greatest(spot, strike)
    solver_udf = F.arrow_udf(_solve_batch, "double")
    return solver_udf(
        F.try_divide(F.least(spot, strike), scale),
        F.try_divide(time_value, scale),
        years,
    )
