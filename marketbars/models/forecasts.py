"""Next-day forecasts. One model is fitted across all symbols, using only lagged features of each symbol.

A model cannot be fitted if the training set is empty or its label is constant. Only in those cases does the forecast
fall back to the symbol's historical average.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from marketbars.functions.epoch import utc_date
from marketbars.operators.versions import current_history
from marketbars.plans.daily import compute_daily_closes
from marketbars.sources.scratch import checkpoint

MIN_HISTORY_DAYS = 5
# L2 regularisation keeps the fit well defined when features are collinear or classes are separable.
_RIDGE = 1e-3
# Added to the mean absolute return to avoid log(0).
_MOVE_FLOOR = 1e-3


def _daily_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("trade_date")


def _lookback_window(days: int | None = None) -> WindowSpec:
    return _daily_window().rowsBetween(-days if days else Window.unboundedPreceding, -1)


def _has_variance(df: DataFrame, column: str) -> bool:
    return bool(df.select(F.min(column) < F.max(column)).first()[0])


def forecast_volume(history: DataFrame, forecast_from: date) -> DataFrame:
    """Forecast each symbol's log volume from ``forecast_from`` onward with a linear regression fitted on earlier days.

    The features are the symbol's mean log volume over the previous day, week and month, and over all prior days.
    """
    log_volume = F.log1p(
        F.sum(F.greatest("tick_volume", F.lit(0)).cast("double"))
    ).alias("log_volume")
    rolling_means = [
        F.avg("log_volume").over(_lookback_window(days)) for days in (1, 5, 20, None)
    ]
    daily = checkpoint(
        current_history(history)
        .groupBy("symbol", utc_date("time_end").alias("trade_date"))
        .agg(log_volume)
        .withColumns(
            {
                "means": F.array(*rolling_means),
                "earlier_days": F.count("*").over(_lookback_window()),
            }
        )
        .filter(F.col("earlier_days") >= MIN_HISTORY_DAYS)
    ).withColumn("features", array_to_vector("means"))
    train_df = daily.filter(daily.trade_date < forecast_from)
    predict_df = daily.filter(daily.trade_date >= forecast_from)
    if _has_variance(train_df, "log_volume"):
        estimator = LinearRegression(
            labelCol="log_volume",
            predictionCol="predicted",
            solver="normal",
            regParam=_RIDGE,
        )
        forecasts = estimator.fit(train_df).transform(predict_df)
    else:
        forecasts = predict_df.withColumn("predicted", F.element_at("means", -1))
    return forecasts.selectExpr(
        "symbol",
        "trade_date",
        "log_volume",
        "means[0] AS previous_log_volume",
        "predicted",
    )


def forecast_large_moves(
    history: DataFrame, forecast_from: date, threshold: float = 0.03
) -> DataFrame:
    """Estimate the probability that the absolute daily return exceeds ``threshold``, from ``forecast_from`` onward.

    A logistic regression is fitted on earlier days. Its features are the symbol's mean absolute return over several
    lookback windows, its historical rate of large moves, and the number of days since its previous close.
    """
    moves = [
        F.log(F.avg(F.abs("daily_return")).over(_lookback_window(days)) + _MOVE_FLOOR)
        for days in (1, 5, 20, None)
    ]
    prior_day_count = F.count("*").over(_lookback_window())
    historical_rate = (F.count_if("large_move").over(_lookback_window()) + 0.5) / (
        prior_day_count + 1
    )
    daily = checkpoint(
        compute_daily_closes(history)
        .withColumn(
            "pause", F.datediff("trade_date", F.lag("trade_date").over(_daily_window()))
        )
        .filter("daily_return IS NOT NULL")
        .withColumn("large_move", F.abs("daily_return") > threshold)
        .withColumns({"past_rate": historical_rate, "earlier_days": prior_day_count})
        .withColumn("inputs", F.array(*moves, "past_rate", F.log("pause")))
        .filter(F.col("earlier_days") >= MIN_HISTORY_DAYS)
    ).withColumns(
        {
            "features": array_to_vector("inputs"),
            "label": F.col("large_move").cast("double"),
        }
    )
    train_df = daily.filter(daily.trade_date < forecast_from)
    predict_df = daily.filter(daily.trade_date >= forecast_from)
    if _has_variance(train_df, "label"):
        model = LogisticRegression(
            regParam=_RIDGE, tol=1e-4, probabilityCol="chances"
        ).fit(train_df)
        forecasts = model.transform(predict_df).withColumn(
            "probability", vector_to_array("chances")[1]
        )
    else:
        forecasts = predict_df.withColumnRenamed("past_rate", "probability")
    return forecasts.select("symbol", "trade_date", "large_move", "probability")
