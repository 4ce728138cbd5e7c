"""Data quality checks for bars: invalid values, feed reconciliation, date gaps and restatements."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.keys import stock_id
from tapehouse.functions.numbers import is_finite, is_positive
from tapehouse.models.repairs import DELIVERY_ORDER
from tapehouse.models.series import (
    union_bar_feeds,
    filter_not_null,
    read_bars,
    symbol_window,
    with_market_days,
)
from tapehouse.operators.dedupe import max_row_per_key
from tapehouse.operators.joins import lookup_join
from tapehouse.schemas import DAILY_DATA, HISTORICAL_DATA, INCOMING_BARS
from tapehouse.sources.tables import read_table

PRICE_COLUMNS = ("open", "high", "low", "close", "adjclose")
BAR_FEEDS = ("history", "daily")


def get_validation_rules() -> dict[str, Column]:
    """Map each rule name to a predicate that is true when a bar violates the rule."""
    # NaN counts as a bad price, but is treated as null here to exclude it from the high/low comparisons.
    open_price, high, low, close = (
        F.nanvl(name, F.lit(None)) for name in ("open", "high", "low", "close")
    )
    return {
        "missing_value": reduce(
            or_, [F.col(name).isNull() for name in (*PRICE_COLUMNS, "volume")]
        ),
        "bad_price": reduce(or_, [~is_positive(name) for name in PRICE_COLUMNS]),
        "high_too_low": high < F.greatest(open_price, close, low),
        "low_too_high": low > F.least(open_price, close),
        "negative_volume": F.col("volume") < 0,
    }


def count_rule_violations(history: DataFrame, daily: DataFrame) -> DataFrame:
    """Count invalid rows per feed, symbol, date and rule. All rules are evaluated in a single scan."""
    violations = F.array(
        *[F.when(condition, rule) for rule, condition in get_validation_rules().items()]
    )
    return (
        filter_not_null(
            _union_with_feed_label(history, daily).withColumn(
                "rule", F.explode(violations)
            ),
            "rule",
        )
        .groupBy("feed", "symbol", "date", "rule")
        .agg(F.count("*").alias("bad_rows"))
    )


def compare_closes(history: DataFrame, daily: DataFrame) -> DataFrame:
    """Return each ticker's row count and maximum close per feed, with a match status, for dates in both feeds.

    The feeds overlap on few dates. Those dates are broadcast first to avoid shuffling the rest of the history.
    """
    closes = filter_not_null(
        _union_with_feed_label(history, daily), "symbol", "date"
    ).filter(is_finite("close"))
    in_feed = {feed: F.col("feed") == feed for feed in BAR_FEEDS}
    in_both = F.bool_or(in_feed["history"]) & F.bool_or(in_feed["daily"])
    shared_dates = (
        closes.groupBy("date").agg(in_both.alias("in_both")).filter("in_both")
    )
    status = (
        F.when(F.col("daily_rows") == 0, "history_only")
        .when(F.col("history_rows") == 0, "daily_only")
        .when(F.col("history_close") == F.col("daily_close"), "match")
        .otherwise("differs")
    )
    return (
        closes.join(F.broadcast(shared_dates), "date", "left_semi")
        .groupBy("symbol", "date")
        .agg(
            *[F.count_if(in_feed[feed]).alias(f"{feed}_rows") for feed in BAR_FEEDS],
            *[
                F.max(F.when(in_feed[feed], F.col("close"))).alias(f"{feed}_close")
                for feed in BAR_FEEDS
            ],
        )
        .withColumn("status", status)
    )


def find_gaps(bars: DataFrame) -> DataFrame:
    """Find ranges of missing market days between a ticker's consecutive bars. A market day is any date with a bar."""
    return (
        with_market_days(
            filter_not_null(bars, "symbol", "date").select("symbol", "date").distinct()
        )
        .select(
            "symbol",
            F.lag("day_after").over(symbol_window()).alias("gap_start"),
            F.col("day_before").alias("gap_end"),
            (F.col("day_number") - F.lag("day_number").over(symbol_window()) - 1).alias(
                "missing_days"
            ),
        )
        .filter(F.col("missing_days") > 0)
    )


def find_restatements(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return one row per stored price or volume that a merge would change. `stored_rows` counts the affected rows.

    As in the merge, every stored duplicate of a bar is matched to its latest delivery with a null-safe join. The
    delivered dates are broadcast first to avoid shuffling the rest of the history.
    """
    keys = ["symbol", "date"]
    fields = [*PRICE_COLUMNS, "vwap", "volume", "unadjustedvolume"]
    latest = max_row_per_key(deliveries.select(*keys, *DELIVERY_ORDER, *fields), keys)
    candidate_bars = lookup_join(
        stored, F.broadcast(deliveries.select("date").distinct()), ["date"], "left_semi"
    )
    versions = candidate_bars.groupBy(*keys, F.struct(*fields).alias("stored")).count()

    def compare_field(field: str) -> Column:
        old_value = F.col("stored")[field]
        new_value = F.col(field)
        values = [
            old_value.cast("double").alias("stored_value"),
            new_value.cast("double").alias("delivered_value"),
        ]
        return F.struct(
            F.lit(field).alias("field"),
            *values,
            old_value.eqNullSafe(new_value).alias("same"),
        )

    compared = lookup_join(versions, latest, keys, "inner").select(
        "*", F.inline(F.array(*map(compare_field, fields)))
    )
    changes = compared.filter(~F.col("same")).groupBy(
        *keys, "arrival_id", "field", "stored_value", "delivered_value"
    )
    return changes.agg(F.sum("count").alias("stored_rows")).select(stock_id(), "*")


def _union_with_feed_label(history: DataFrame, daily: DataFrame) -> DataFrame:
    return union_bar_feeds(
        history.withColumn("feed", F.lit("history")),
        daily.withColumn("feed", F.lit("daily")),
    )


def bar_sanity_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Report stored bars with missing or invalid prices or volume, counted per rule."""
    return count_rule_violations(
        read_table(spark, folder, HISTORICAL_DATA),
        read_table(spark, folder, DAILY_DATA),
    )


def reconcile_history_with_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile closing prices between the history and daily feeds on overlapping dates."""
    return compare_closes(
        read_table(spark, folder, HISTORICAL_DATA),
        read_table(spark, folder, DAILY_DATA),
    )


def missing_bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report the ranges of market days missing from each ticker's bars."""
    return find_gaps(read_bars(spark, folder))


def restated_bar_values(spark: SparkSession, folder: str) -> DataFrame:
    """Report the stored prices and volumes that the incoming bars would change, for review before the merge."""
    return find_restatements(
        read_bars(spark, folder), read_table(spark, folder, INCOMING_BARS)
    )
