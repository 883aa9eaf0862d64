"""Vectorized standard normal CDF, with a relative error of about 1e-14 far into the lower tail.

With t = 2 / (2 + z), erfc(z) = t * exp(-z**2) * f(t), where f is smooth enough to approximate with a single polynomial.
The polynomial is interpolated from ``math.erfc`` at import time.
"""

import math
from fractions import Fraction

import numpy as np
from numpy.polynomial import Chebyshev, Polynomial

# erfc underflows beyond z = 26.
_DOMAIN = (2 / (2 + 26), 1)
_DEGREE = 24


def _smooth_factor(t: float) -> float:
    z = 2 / t - 2
    square_rounding_error = float(Fraction(z) ** 2 - Fraction(z * z))
    return math.erfc(z) * math.exp(z * z) * (1 + square_rounding_error) / t


_SMOOTH_POLYNOMIAL = Chebyshev.interpolate(
    np.vectorize(_smooth_factor), _DEGREE, _DOMAIN
).convert(_DOMAIN, Polynomial)


def normal_cdf(x: np.ndarray) -> np.ndarray:
    """Evaluate the standard normal CDF at each element of ``x``."""
    t = 2 / (2 + np.abs(x) / math.sqrt(2))
    tail = 0.5 * t * np.exp(-x * x / 2) * _SMOOTH_POLYNOMIAL(t)
    return np.where(x < 0, tail, 1 - tail)
