"""Build and refresh `fact_stocks`, which contains every bar from the historical and daily feeds.

The fact table is not deduplicated: a bar that appears in both feeds, or was loaded twice, yields several rows with the
same `stock_id`. An incremental refresh only appends rows after the latest stored date; `repairs` handles the rest.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.models.staging import STG_DAILY_DATA, STG_HISTORICAL_DATA, stage_history
from tapehouse.operators.incremental import (
    append_after_key_watermarks,
    append_after_watermark,
)
from tapehouse.operators.joins import union_all
from tapehouse.schemas import DAILY_DATA, FACT_STOCKS, HISTORICAL_DATA, INCOMING_BARS
from tapehouse.sinks.commits import BatchId, Commit
from tapehouse.sinks.warehouse import Warehouse
from tapehouse.sources.exports import Export


def staged_bars(
    warehouse: Warehouse, first: date | None = None, last: date = date.max
) -> DataFrame:
    """Union both bar staging views, keeping duplicates. If `first` is set, months outside the range may be pruned."""
    return union_all(
        view.read(warehouse, first, last)
        for view in (STG_HISTORICAL_DATA, STG_DAILY_DATA)
    )


def refresh_fact(
    warehouse: Warehouse, *, full_refresh: bool = False, batch: BatchId | None = None
) -> Commit:
    """Load all staged bars on the first run or a full refresh; otherwise append those after the latest stored date."""
    fact_table = warehouse.table(FACT_STOCKS)
    if full_refresh:
        return fact_table.replace(staged_bars(warehouse))
    return append_after_watermark(
        fact_table, partial(staged_bars, warehouse), "date", batch
    )


def append_new_bars_per_symbol(warehouse: Warehouse, bars: DataFrame) -> Commit:
    """Append bars dated after their ticker's watermark, so that lagging tickers are still loaded."""
    return append_after_key_watermarks(
        warehouse.existing(FACT_STOCKS), stage_history(bars), ["symbol"], "date"
    )


def count_bars_by_date(fact_df: DataFrame) -> DataFrame:
    """Count rows (`bar_count`) and distinct ids (`stock_count`) per date.

    Each symbol, including null, has exactly one id per date.
    """
    per_stock = fact_df.groupBy("date", "symbol").count()
    return per_stock.groupBy("date").agg(
        F.sum("count").alias("bar_count"), F.count("*").alias("stock_count")
    )


def build_scratch_fact_warehouse(export: Export) -> Warehouse:
    """Create a scratch warehouse with the export's two bar feeds and build the fact table from them."""
    warehouse = export.scratch_warehouse(HISTORICAL_DATA, DAILY_DATA)
    refresh_fact(warehouse)
    return warehouse


def build_fact_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full fact table from both bar feeds and return the stored rows."""
    return build_scratch_fact_warehouse(Export(spark, folder)).read(FACT_STOCKS)


def refresh_fact_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table after an initial load of the historical feed and an incremental load of the daily feed."""
    export = Export(spark, folder)
    warehouse = export.scratch_warehouse(HISTORICAL_DATA)
    warehouse.table(DAILY_DATA).create()
    refresh_fact(warehouse)
    export.attach_to(warehouse, DAILY_DATA)
    refresh_fact(warehouse)
    return warehouse.read(FACT_STOCKS)


def refresh_partitioned_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table, refresh it with the incoming bars, and summarize the date partitions each run wrote."""
    export = Export(spark, folder)
    warehouse = build_scratch_fact_warehouse(export)
    build_commit = warehouse.table(FACT_STOCKS).head
    warehouse.table(HISTORICAL_DATA).attach(export.path(INCOMING_BARS))
    refresh_commit = refresh_fact(warehouse)
    fact_table = warehouse.table(FACT_STOCKS)
    return union_all(
        count_bars_by_date(fact_table.read_added(commit)).withColumn(
            "written_in_run", F.lit(run_number)
        )
        for run_number, commit in enumerate([build_commit, refresh_commit], start=1)
    )


def refresh_fact_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the fact table using per-ticker watermarks and return the incoming bars that were appended."""
    export = Export(spark, folder)
    warehouse = build_scratch_fact_warehouse(export)
    commit = append_new_bars_per_symbol(warehouse, export.read(INCOMING_BARS))
    return warehouse.table(FACT_STOCKS).read_added(commit)
