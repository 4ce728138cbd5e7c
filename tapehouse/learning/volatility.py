"""Volatility forecasting.

Volatility clusters, but reverts to each ticker's long-run level. A single regression, pooled across all tickers,
therefore combines weekly, monthly and full-history volatility (following Corsi, 2009). It is fitted in log space, which
keeps forecasts positive and makes them estimate typical values rather than means skewed by a few crashes.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.numbers import is_finite
from tapehouse.models.series import (
    compute_daily_returns,
    trailing_window,
    read_prices,
    symbol_window,
)
from tapehouse.session import materialize

HORIZON = 20
PREDICTORS = ("week_volatility", "past_volatility", "lifetime_volatility")

# Added before taking logarithms, because a constant price has zero volatility.
_LOG_EPSILON = 1e-4
_MAX_LOG = 700.0


def build_volatility_examples(prices: DataFrame) -> DataFrame:
    """Build one example per symbol and date with a full horizon of returns before and after it.

    Each example has the predictors, the target and `known_on`, the date on which the target became available.
    """
    return (
        compute_daily_returns(prices)
        .withColumns(
            {
                "returns": F.row_number().over(symbol_window()),
                "week_volatility": F.avg(F.abs("daily_return")).over(
                    trailing_window(5)
                ),
                "past_volatility": F.stddev_samp("daily_return").over(
                    trailing_window(HORIZON)
                ),
                "lifetime_volatility": F.stddev_samp("daily_return").over(
                    symbol_window()
                ),
            }
        )
        .withColumns(
            {
                "actual_volatility": F.lead("past_volatility", HORIZON).over(
                    symbol_window()
                ),
                "known_on": F.lead("date", HORIZON).over(symbol_window()),
            }
        )
        .filter((F.col("returns") >= HORIZON) & F.col("known_on").isNotNull())
        .select("symbol", "date", *PREDICTORS, "actual_volatility", "known_on")
    )


def fit_forecast(examples: DataFrame) -> Column:
    """Fit the regression and return the forecast as a column expression over the predictors.

    The model predicts a correction to past volatility, with regularisation that weakens as the number of examples
    grows. With no valid examples, the forecast is the past volatility unchanged.
    """
    valid_examples = examples.filter(
        is_finite("lifetime_volatility") & is_finite("actual_volatility")
    )
    if not (n_examples := valid_examples.count()):
        return F.col("past_volatility")
    correction = _log("actual_volatility") - _log("past_volatility")
    log_examples = valid_examples.select(
        *[_log(name).alias(name) for name in PREDICTORS], correction.alias("label")
    )
    assembled = VectorAssembler(
        inputCols=list(PREDICTORS), outputCol="features"
    ).transform(log_examples)
    model = LinearRegression(regParam=1 / n_examples, standardization=False).fit(
        assembled
    )
    terms = [
        float(weight) * _log(name)
        for weight, name in zip(model.coefficients.toArray(), PREDICTORS)
    ]
    log_forecast = sum(terms, _log("past_volatility") + model.intercept)
    return F.greatest(
        F.exp(F.least(log_forecast, F.lit(_MAX_LOG))) - _LOG_EPSILON, F.lit(0.0)
    )


def backtest_forecast(prices: DataFrame, cutoff: date) -> DataFrame:
    """Train on examples whose target was known before `cutoff`, and forecast those dated on or after it."""
    examples = materialize(build_volatility_examples(prices))
    forecast = fit_forecast(examples.filter(F.col("known_on") < cutoff))
    return examples.filter(F.col("date") >= cutoff).select(
        "symbol",
        "date",
        "past_volatility",
        "actual_volatility",
        forecast.alias("predicted_volatility"),
    )


def _log(name: str) -> Column:
    return F.log(F.col(name) + _LOG_EPSILON)


def volatility_forecast(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Return predicted and actual volatility over the next 20 trading days, per ticker and date from `cutoff` on."""
    return backtest_forecast(read_prices(spark, folder), cutoff)
