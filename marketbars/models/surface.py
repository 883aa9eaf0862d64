"""Fit a smooth implied volatility surface per underlying and day.

With ``k`` the log of strike over spot and ``r`` the square root of the years to expiry, the surface is

    level + skew * k + smile * k**2 + term * r + term_skew * k * r

It is fitted by weighted least squares. The normal equations are plain sums, so even a hot underlying's trades are
aggregated map-side, and only a 5x5 system per surface is solved in Python.
"""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.epoch import utc_date
from marketbars.operators.lookup import join_lookup
from marketbars.sources.scratch import materialize

TERMS = {
    "level": "1D",
    "skew": "k",
    "smile": "k * k",
    "term": "r",
    "term_skew": "k * r",
}

_SURFACE_KEY = ["underlying_symbol", "trade_date"]
# Prior standard deviation of the residuals. Its influence fades once trades clearly outnumber terms.
_PRIOR_NOISE = 0.05
# A trade whose residual from the initial fit is within this bound is never treated as an outlier.
_MIN_NOISE = 0.01


def _solve_ridge(
    gram: pa.Array, moments: pa.Array, mean_square: pa.Array, trades: pa.Array
) -> pa.Array:
    """Solve a ridge regression per row and return the coefficients followed by the RMSE.

    All coefficients except the level are shrunk toward 0, more strongly when trades are few or noisy, so that a
    thinly traded day gets a flat surface instead of an overfitted one.
    """
    num_terms = len(TERMS)
    num_trades = trades.to_numpy()[:, None, None]
    rows, columns = np.triu_indices(num_terms)
    matrices = np.empty((len(gram), num_terms, num_terms))
    matrices[:, rows, columns] = matrices[:, columns, rows] = (
        gram.flatten().to_numpy().reshape(-1, len(rows))
    )
    targets = moments.flatten().to_numpy().reshape(-1, num_terms, 1)
    mse = 0
    for _ in range(2):
        noise_variance = (num_trades * mse + num_terms * _PRIOR_NOISE**2) / (
            num_trades + num_terms
        )
        coeffs = np.linalg.solve(
            matrices
            + noise_variance / num_trades * np.diag([0] + [1] * (num_terms - 1)),
            targets,
        )
        mse = np.maximum(
            mean_square.to_numpy()[:, None, None]
            - coeffs.mT @ (2 * targets - matrices @ coeffs),
            0,
        )
    return pa.array(
        list(np.concatenate([coeffs, np.sqrt(mse)], axis=1)[:, :, 0]),
        pa.list_(pa.float64()),
    )


def _fit_coefficients(points: DataFrame) -> DataFrame:
    def weighted_mean(expr: str) -> Column:
        return F.expr(f"sum(weight * {expr}) / sum(weight)")

    stats = points.groupBy(*_SURFACE_KEY).agg(
        F.expr("count(*) AS trades"),
        F.expr("exp(min(k)) AS min_moneyness"),
        F.expr("exp(max(k)) AS max_moneyness"),
        F.expr("pow(min(r), 2) AS min_years"),
        F.expr("pow(max(r), 2) AS max_years"),
        F.array(
            *(
                weighted_mean(f"{a} * {b}")
                for a, b in combinations_with_replacement(TERMS.values(), 2)
            )
        ).alias("gram"),
        F.array(
            *(weighted_mean(f"{term} * implied_vol") for term in TERMS.values())
        ).alias("moments"),
        weighted_mean("implied_vol * implied_vol").alias("mean_square"),
    )
    return (
        stats.withColumn(
            "solution",
            F.arrow_udf(_solve_ridge, "array<double>")(
                "gram", "moments", "mean_square", "trades"
            ),
        )
        .withColumns(
            {
                name: F.col("solution")[index]
                for index, name in enumerate([*TERMS, "rmse"])
            }
        )
        .drop("gram", "moments", "mean_square", "solution")
    )


def fit_surfaces(priced_trades: DataFrame) -> DataFrame:
    """Return the coefficients, weighted RMSE, and fitted moneyness and expiry ranges per underlying and day.

    ``priced_trades`` must have ``spot``, ``years_left`` and ``implied_vol``. Trades are weighted by vega, since the
    implied volatility of an option far from the money is very sensitive to small price changes. A second fit then
    downweights outliers from the first, most of which were matched to a bad print of the underlying.
    """
    points = materialize(
        priced_trades.withColumn("trade_date", utc_date("trade_time")).selectExpr(
            *_SURFACE_KEY,
            "implied_vol",
            "ln(strike / spot) AS k",
            "sqrt(years_left) AS r",
        )
    )
    vega = F.expr("r * exp(-pow(implied_vol * r / 2 - k / (implied_vol * r), 2) / 2)")
    points = points.withColumn("weight", vega).filter("weight > 0")
    residual = f"implied_vol - ({' + '.join(f'{name} * {term}' for name, term in TERMS.items())})"
    robust_weight = F.expr(
        f"weight / pow(1 + pow(({residual}) / greatest(2 * rmse, {_MIN_NOISE}), 2), 2)"
    )
    initial_fit = _fit_coefficients(points).select(*_SURFACE_KEY, *TERMS, "rmse")
    return _fit_coefficients(
        join_lookup(points, initial_fit, _SURFACE_KEY).withColumn(
            "weight", robust_weight
        )
    )


def surface_value(moneyness: Column, years: Column) -> Column:
    """Evaluate a fitted surface at a moneyness (strike / spot) and years to expiry, with flat extrapolation."""
    k = F.log(F.least(F.greatest(moneyness, "min_moneyness"), "max_moneyness"))
    r = F.sqrt(F.least(F.greatest(years, "min_years"), "max_years"))
    return (
        F.col("level")
        + (F.col("skew") + F.col("smile") * k + F.col("term_skew") * r) * k
        + F.col("term") * r
    )
