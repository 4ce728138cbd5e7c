"""Fact table repairs: upsert restated bars, backfill a date range and remove duplicates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.keys import stock_id
from tapehouse.models.facts import (
    count_bars_by_date,
    build_scratch_fact_warehouse,
    staged_bars,
)
from tapehouse.operators.dedupe import max_row_per_key
from tapehouse.operators.joins import lookup_join
from tapehouse.operators.key_filter import KeyFilter
from tapehouse.operators.merge import replace_window, upsert
from tapehouse.schemas import BAR, FACT_STOCKS, HISTORICAL_DATA, INCOMING_BARS
from tapehouse.session import materialize
from tapehouse.sinks.commits import Commit
from tapehouse.sinks.warehouse import Warehouse
from tapehouse.sources.exports import Export

# The id already determines the date, but including the date in the merge key enables partition pruning.
BAR_KEY = ("stock_id", "date")

# Columns that order the deliveries of a bar from oldest to newest.
DELIVERY_ORDER = ("received_at", "arrival_id")


def merge_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> Commit:
    """Upsert the latest delivery of each bar, regardless of its date. Only affected date partitions are rewritten."""
    latest_deliveries = max_row_per_key(
        deliveries.select(stock_id(), "*"), BAR_KEY, by=DELIVERY_ORDER
    )
    return upsert(warehouse.existing(FACT_STOCKS), latest_deliveries, BAR_KEY)


def backfill(warehouse: Warehouse, first: date, last: date) -> Commit:
    """Rebuild dates `first` through `last` from staging, including late-arriving bars skipped by the watermark."""
    return replace_window(
        warehouse.existing(FACT_STOCKS),
        staged_bars(warehouse, first, last),
        "date",
        first,
        last,
    )


def deduplicate_bars_with_counts(fact_df: DataFrame) -> DataFrame:
    """Return the max bar per symbol and date, with total (`copies`) and distinct (`versions`) row counts."""
    value_cols = [name for name in BAR.fieldNames() if name not in ("symbol", "date")]
    return (
        fact_df.groupBy("symbol", "date", *value_cols)
        .count()
        .groupBy("symbol", "date")
        .agg(
            F.max(F.struct(*value_cols)).alias("bar"),
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
        )
        .select(stock_id(), "symbol", "date", "bar.*", "copies", "versions")
    )


def remove_duplicates(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the fact table by id and return its rows with their original `copies` and `versions` counts.

    Duplicates are detected from the key columns, and only the date partitions containing them are overwritten. A Bloom
    filter of the duplicate keys selects the rows to compare. The rest are already partitioned by date and are copied
    without a shuffle.
    """
    table = warehouse.existing(FACT_STOCKS)
    keys = ["symbol", "date"]
    duplicate_keys = materialize(
        table.read().groupBy(*keys).count().filter(F.col("count") > 1).drop("count")
    )
    affected_dates = table.partitions_of(duplicate_keys)
    key_filter = KeyFilter(duplicate_keys, keys)
    existing = table.read(affected_dates)
    deduplicated = materialize(
        deduplicate_bars_with_counts(key_filter.candidates(existing))
    )
    repaired = key_filter.others(existing).unionByName(
        table.rebalanced(deduplicated.select(*existing.columns))
    )
    table.replace_partitions(repaired, affected_dates, rebalance=False)
    unique = key_filter.others(table.read(affected_dates)).unionByName(
        table.read(table.partitions() - affected_dates)
    )
    return unique.withColumns(
        dict.fromkeys(["copies", "versions"], F.lit(1).cast("long"))
    ).unionByName(deduplicated)


def merge_fact_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the incoming bars (new, late or restated) by `stock_id` and return the fact table."""
    export = Export(spark, folder)
    warehouse = build_scratch_fact_warehouse(export)
    merge_deliveries(warehouse, export.read(INCOMING_BARS))
    return warehouse.read(FACT_STOCKS)


def backfill_fact_window(
    spark: SparkSession,
    folder: str,
    first: date = date(2025, 1, 2),
    last: date = date(2025, 1, 31),
) -> DataFrame:
    """Stage the incoming bars, backfill a date range, and return fact row counts per date before and after."""
    export = Export(spark, folder)
    warehouse = build_scratch_fact_warehouse(export)
    counts_before = (
        warehouse.read(FACT_STOCKS)
        .groupBy("date")
        .agg(F.count("*").alias("rows_before"))
    )
    warehouse.table(HISTORICAL_DATA).attach(export.path(INCOMING_BARS))
    backfill(warehouse, first, last)
    return lookup_join(
        count_bars_by_date(warehouse.read(FACT_STOCKS)), counts_before, ["date"]
    ).select(
        "date",
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        F.col("bar_count").alias("rows_after"),
        "stock_count",
    )


def deduplicate_fact_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table deduplicated by `stock_id`, with each bar's original copy and version counts."""
    return remove_duplicates(build_scratch_fact_warehouse(Export(spark, folder)))
