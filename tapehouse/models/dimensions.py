"""Company and news dimensions, and helper tables for joining to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.functions.keys import news_id
from tapehouse.models.series import deduplicate_snapshots, symbol_window
from tapehouse.models.staging import (
    STG_COMPANY_INFO_DATA,
    STG_NEWS_DATA,
    StagingView,
    company_rows,
)
from tapehouse.operators.dedupe import max_row_per_key
from tapehouse.schemas import (
    COMPANY_INFO_DATA,
    DATE,
    DIM_COMPANY,
    DIM_NEWS,
    INTEGER,
    NEWS_DATA,
    POSITION,
    TEXT,
    TableSpec,
    columns,
)
from tapehouse.sinks.warehouse import Warehouse
from tapehouse.sources.exports import Export
from tapehouse.sources.tables import read_table

TRACKED_ATTRIBUTES = ("name", "exchange", "sector", "industry")

DIM_COMPANY_HISTORY = TableSpec(
    "dim_company_history",
    columns(
        symbol=TEXT,
        version=POSITION,
        **dict.fromkeys(TRACKED_ATTRIBUTES, TEXT),
        valid_from=DATE,
        valid_to=DATE,
        snapshots=INTEGER,
    ),
)


def rebuild_dimension(
    table: TableSpec, view: StagingView, warehouse: Warehouse
) -> DataFrame:
    """Overwrite a dimension table from its staging view and return the stored rows."""
    return warehouse.publish_table(table, view.read(warehouse))


def rebuild_dim_company(warehouse: Warehouse) -> DataFrame:
    """Publish `stg_company_info_data` and rebuild `dim_company` from it."""
    STG_COMPANY_INFO_DATA.publish(warehouse)
    return rebuild_dimension(DIM_COMPANY, STG_COMPANY_INFO_DATA, warehouse)


def rebuild_dim_news(warehouse: Warehouse) -> DataFrame:
    """Publish `stg_news_data` and rebuild `dim_news` from it."""
    STG_NEWS_DATA.publish(warehouse)
    return rebuild_dimension(DIM_NEWS, STG_NEWS_DATA, warehouse)


def get_current_profiles(overviews: DataFrame) -> DataFrame:
    """Return the latest company dimension row for each symbol. Nulls are not filled from older rows."""
    return company_rows(
        max_row_per_key(
            overviews.filter(F.col("symbol").isNotNull()), ["symbol"], by=["date"]
        )
    )


def build_attribute_history(
    overviews: DataFrame, attributes: Sequence[str] = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive snapshots with the same `attributes`.

    `valid_to` is exclusive, and null for the current version.
    """
    tracked_values = F.struct(*attributes)
    has_changed = ~tracked_values.eqNullSafe(
        F.lag(tracked_values).over(symbol_window())
    )
    return (
        deduplicate_snapshots(overviews, *attributes)
        .withColumn("changed", has_changed)
        .withColumn("version", F.count_if("changed").over(symbol_window()).cast("int"))
        .groupBy("symbol", "version", *attributes)
        .agg(F.min("date").alias("valid_from"), F.count("*").alias("snapshots"))
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(Window.partitionBy("symbol").orderBy("version")),
        )
    )


def map_superseded_news_ids(news: DataFrame) -> DataFrame:
    """Map the id from each earlier load date of an article to its current id."""
    loads = news.select("symbol", "url", F.col("date").alias("old_date")).distinct()
    return (
        loads.withColumn(
            "current_load_date",
            F.max("old_date").over(Window.partitionBy("symbol", "url")),
        )
        .filter(~F.col("old_date").eqNullSafe(F.col("current_load_date")))
        .select(
            news_id("old_date").alias("old_news_id"),
            news_id("current_load_date").alias("current_news_id"),
            "*",
        )
    )


def build_dim_company(spark: SparkSession, folder: str) -> DataFrame:
    """Build the company dimension: one snapshot per symbol and load date."""
    return rebuild_dim_company(
        Export(spark, folder).scratch_warehouse(COMPANY_INFO_DATA)
    )


def build_dim_news(spark: SparkSession, folder: str) -> DataFrame:
    """Build the news dimension: the latest load of each article per ticker."""
    return rebuild_dim_news(Export(spark, folder).scratch_warehouse(NEWS_DATA))


def current_company_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current company row for each ticker, which can be joined to bars on symbol without fan-out."""
    return get_current_profiles(read_table(spark, folder, COMPANY_INFO_DATA))


def company_attribute_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of company name, exchange, sector and industry to the `target` warehouse."""
    versions = build_attribute_history(read_table(spark, folder, COMPANY_INFO_DATA))
    return Warehouse.at_or_scratch(spark, target).publish_table(
        DIM_COMPANY_HISTORY, versions
    )


def news_id_remap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the old and current ids of reloaded articles, for updating stale references."""
    return map_superseded_news_ids(read_table(spark, folder, NEWS_DATA))
