"""Prediction of whether a ticker closes higher on the next market day.

Predictions are made as of the calendar day before that market day, so Friday's row includes weekend news. Features
are point-in-time: analyst ratings apply from the day after they are loaded, and an article applies once both published
and loaded, with the label from its first load. Without fresh news, predictions are near chance, as the scorecard shows.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.analytics.analysts import get_rated_snapshots
from tapehouse.functions.sentiment import sentiment_score
from tapehouse.learning.saved_models import save_model
from tapehouse.models.series import (
    get_active_market_days,
    filter_not_null,
    trailing_window,
    read_prices,
    symbol_window,
)
from tapehouse.operators.asof import forward_fill
from tapehouse.schemas import COMPANY_INFO_DATA, NEWS_DATA
from tapehouse.session import materialize
from tapehouse.sinks.warehouse import Warehouse
from tapehouse.sources.tables import read_table

DIRECTION_MODEL = "next_day_direction"
DEFAULT_CUTOFF = date(2024, 12, 1)

FEATURES = (
    "change_1",
    "change_5",
    "change_20",
    "drift",
    "volatility",
    "consensus",
    "fresh_news",
    "news_week",
)

# The market day after the latest date is not known yet. Assume the gap is at most a long weekend.
MAX_GAP_DAYS = 4

# Shrink each ticker's mean return with a prior of this many zero-return days, so short histories carry little weight.
DRIFT_PRIOR_DAYS = 20

# L2 regularisation strength, tuned for accuracy on the last two months before the default cutoff.
REGULARISATION = 0.1


def aggregate_news_by_market_day(news: DataFrame, days: DataFrame) -> DataFrame:
    """Sum sentiment `score` per ticker and market `date`, over articles newly available before the next market day.

    `fresh_score` excludes articles published before the date, which are already priced into the close.
    """
    first_load = F.struct(
        F.greatest("date", "time_published").alias("known_on"),
        "time_published",
        sentiment_score().alias("score"),
    )
    articles = (
        filter_not_null(news, "symbol", "url", "date")
        .groupBy("symbol", "url")
        .agg(F.min(first_load).alias("first"))
    )
    as_of_date = F.date_sub(
        F.coalesce("day_after", F.date_add("date", MAX_GAP_DAYS)), 1
    )
    calendar_days = days.select(
        "date", F.explode(F.sequence("date", as_of_date)).alias("known_on")
    )
    fresh_score = F.when(F.col("time_published") >= F.col("date"), F.col("score"))
    return (
        articles.select("symbol", "first.*")
        .join(F.broadcast(calendar_days), "known_on")
        .groupBy("symbol", "date")
        .agg(F.sum("score").alias("score"), F.sum(fresh_score).alias("fresh_score"))
    )


def build_direction_examples(
    prices: DataFrame, overviews: DataFrame, news: DataFrame
) -> DataFrame:
    """Build features per ticker and market day, with nulls as 0. `closed_higher` is null without a next-day price."""
    market_days = materialize(get_active_market_days(prices))
    with_news = prices.join(
        aggregate_news_by_market_day(news, market_days), ["symbol", "date"], "left"
    )
    consensus = F.try_divide("net_rating", "analysts").alias("consensus")
    ratings = get_rated_snapshots(overviews).select("symbol", "date", consensus)
    log_price = F.log("price")
    has_next_day = F.lead("date").over(symbol_window()) == F.col("day_after")
    examples = (
        forward_fill(with_news, ratings, "symbol", "date", strict=True)
        .join(F.broadcast(market_days), "date")
        .withColumns(
            {
                f"change_{days}": log_price
                - F.lag(log_price, days).over(symbol_window())
                for days in (1, 5, 20)
            }
        )
        .withColumns(
            {
                "drift": F.sum("change_1").over(symbol_window())
                / (F.row_number().over(symbol_window()) + DRIFT_PRIOR_DAYS),
                "volatility": F.stddev_pop("change_1").over(trailing_window(20)),
                # Compress scores with asinh so that heavily covered tickers do not dominate the fit.
                "fresh_news": F.asinh("fresh_score"),
                "news_week": F.asinh(F.sum("score").over(trailing_window(5))),
                "closed_higher": F.when(
                    has_next_day, F.lead("price").over(symbol_window()) > F.col("price")
                ),
            }
        )
    )
    features = [F.coalesce(name, F.lit(0.0)).alias(name) for name in FEATURES]
    return examples.select("symbol", "date", "day_after", "closed_higher", *features)


def fit_direction_model(examples: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on the labelled examples. Return None unless both classes are present."""
    labelled = filter_not_null(examples, "closed_higher").withColumn(
        "label", F.col("closed_higher").cast("double")
    )
    if labelled.select("label").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(
        stages=[assembler, LogisticRegression(regParam=REGULARISATION, maxIter=25)]
    ).fit(labelled)


def predict_direction(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return `probability_up`, `predicted_up` and `actual_up` per example. Without a model, the probability is 0.5."""
    scored = model.transform(examples) if model else examples
    probability = vector_to_array("probability")[1] if model else F.lit(0.5)
    return scored.select(
        "symbol",
        "date",
        (F.col("fresh_news") != 0).alias("has_news_signal"),
        probability.alias("probability_up"),
        (probability > 0.5).alias("predicted_up"),
        F.col("closed_higher").alias("actual_up"),
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute accuracy, the always-up baseline accuracy and the Brier score, by month and `has_news_signal`.

    A constant probability of 0.5 has a Brier score of 0.25; lower is better.
    """
    label = F.col("actual_up").cast("double")
    return (
        filter_not_null(predictions, "actual_up")
        .groupBy(F.trunc("date", "month").alias("month_start"), "has_news_signal")
        .agg(
            F.count("*").alias("predictions"),
            F.avg((F.col("predicted_up") == F.col("actual_up")).cast("double")).alias(
                "accuracy"
            ),
            F.avg(label).alias("share_up"),
            F.avg((F.col("probability_up") - label) ** 2).alias("brier_score"),
        )
    )


def next_day_direction_model(
    spark: SparkSession,
    folder: str,
    cutoff: date = DEFAULT_CUTOFF,
    target: str | None = None,
) -> DataFrame:
    """Return out-of-sample predictions per ticker and day from `cutoff` on. The last day's rows are the forecast.

    The model is trained on outcomes known before `cutoff`, and saved to the warehouse at `target` if one is given.
    """
    overviews = read_table(spark, folder, COMPANY_INFO_DATA)
    news = read_table(spark, folder, NEWS_DATA)
    examples = materialize(
        build_direction_examples(read_prices(spark, folder), overviews, news)
    )
    model = fit_direction_model(examples.filter(F.col("day_after") < cutoff))
    if model and target:
        save_model(Warehouse(spark, target), DIRECTION_MODEL, model)
    return predict_direction(examples.filter(F.col("date") >= cutoff), model)


def direction_model_scorecard(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return monthly evaluation metrics for the next-day predictions since `cutoff`."""
    return evaluate_predictions(next_day_direction_model(spark, folder, cutoff))
