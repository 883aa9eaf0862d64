"""Extract common factors from daily returns with a truncated singular value decomposition (SVD).

The returns matrix has one row per symbol and stays distributed. Only data sized by the number of dates is collected
or broadcast.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.plans.daily import MIN_DAYS, compute_daily_returns
from marketbars.sources.scratch import checkpoint
from marketbars.sources.table import Table

# Up to this many dates, the Gram matrix (32 MB) is decomposed on the driver. Above it, Spark's iterative SVD is used.
MAX_DIRECT_DATES = 2_000


@dataclass(frozen=True)
class FactorModel:
    """A fitted factor model. ``factors`` holds an array of orthonormal factor values per date. ``loadings`` holds each
    symbol's loadings, ``return_days``, sum of squared returns (``total_square``) and its ``explained_share``.
    """

    factors: DataFrame
    loadings: DataFrame

    def save(self, factors_table: Table, loadings_table: Table) -> "FactorModel":
        """Overwrite both tables and return the model as written."""
        return FactorModel(
            factors_table.replace(self.factors), loadings_table.replace(self.loadings)
        )


def _row_matrix(returns: DataFrame, calendar: DataFrame, n_dates: int) -> RowMatrix:
    """Build a matrix with one row per symbol, sparse where smaller. Checkpointed, as iterative SVD rereads it."""
    points = F.sort_array(F.collect_list(F.struct("place", "daily_return"))).alias(
        "points"
    )
    # Zero-fill the missing dates before each return.
    padded = """flatten(transform(points, (point, i) -> concat(
                    array_repeat(0D, point.place - coalesce(get(points, i - 1).place, -1) - 1),
                    array(point.daily_return))))"""
    dense = array_to_vector(
        F.expr(
            f"concat({padded}, array_repeat(0D, {n_dates - 1} - element_at(points, -1).place))"
        )
    )
    vectors = (
        returns.join(F.broadcast(calendar), "trade_date")
        .groupBy("symbol")
        .agg(points)
        .select(dense.alias("dense"))
    )
    sized = VectorSizeHint(
        inputCol="dense", size=n_dates, handleInvalid="optimistic"
    ).transform(vectors)
    compressed = (
        VectorAssembler(inputCols=["dense"], outputCol="row")
        .transform(sized)
        .select("row")
    )
    return RowMatrix(
        checkpoint(MLUtils.convertVectorColumnsFromML(compressed)), numCols=n_dates
    )


def _top_singular_vectors(
    matrix: RowMatrix, k: int, max_direct_dates: int
) -> np.ndarray:
    if matrix.numCols() <= max_direct_dates:
        return np.linalg.eigh(matrix.computeGramianMatrix().toArray()).eigenvectors[
            :, : -k - 1 : -1
        ]
    return matrix.computeSVD(k).V.toArray()


def fit_factors(
    history: DataFrame,
    n_factors: int = 3,
    min_days: int = MIN_DAYS,
    max_direct_dates: int = MAX_DIRECT_DATES,
) -> FactorModel:
    """Fit the best rank-``n_factors`` model to symbols with at least ``min_days`` returns, zero-filling gaps."""
    spark = history.sparkSession
    with_day_counts = compute_daily_returns(history).withColumn(
        "days", F.expr("count(*) OVER (PARTITION BY symbol)")
    )
    returns = checkpoint(
        with_day_counts.filter(F.col("days") >= min_days).select(
            "symbol", "trade_date", "daily_return"
        )
    )
    dates = sorted(
        row.trade_date for row in returns.select("trade_date").distinct().collect()
    )
    calendar = pa.table(
        {
            "trade_date": pa.array(dates, pa.date32()),
            "place": np.arange(len(dates), dtype=np.int32),
        }
    )
    values = np.zeros((len(dates), n_factors))
    if dates:
        matrix = _row_matrix(returns, spark.createDataFrame(calendar), len(dates))
        singular_vectors = _top_singular_vectors(matrix, n_factors, max_direct_dates)
        values[:, : singular_vectors.shape[1]] = singular_vectors
    factors = spark.createDataFrame(
        calendar.set_column(
            1, "factors", pa.array(list(values), pa.list_(pa.float64()))
        )
    )
    loadings = (
        returns.join(F.broadcast(factors), "trade_date")
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS return_days"),
            F.expr("sum(daily_return * daily_return) AS total_square"),
            F.array(
                *(F.expr(f"sum(daily_return * factors[{i}])") for i in range(n_factors))
            ).alias("loadings"),
        )
    )
    explained = "least(aggregate(loadings, 0D, (sum, loading) -> sum + loading * loading), total_square)"
    explained_share = F.expr(f"try_divide({explained}, total_square)")
    return FactorModel(factors, loadings.withColumn("explained_share", explained_share))
