"""SQL access to the warehouse: tables registered by name, and staging views that reflect other jobs' loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.ingest.loads import load_feeds
from tapehouse.models.repairs import merge_deliveries
from tapehouse.models.staging import STAGING_VIEWS
from tapehouse.operators.joins import union_all
from tapehouse.plans.feed_flows import forward_quotes
from tapehouse.plans.model_run import run_models
from tapehouse.schemas import INCOMING_BARS
from tapehouse.session import materialize, create_isolated_session
from tapehouse.sinks.warehouse import Warehouse
from tapehouse.sources.exports import Export
from tapehouse.sources.feeds import FEEDS

# Pre-aggregate both tables to one row per ticker and month so that a hot ticker cannot skew the sector join.
MONTHLY_SECTOR_REPORT = """
WITH sectors AS (
    SELECT symbol, max_by(sector, date) AS sector FROM dim_company WHERE date IS NOT NULL GROUP BY symbol
), days AS (
    SELECT symbol, date AS day, count(*) AS fact_rows, 0 AS news_rows,
           max(close * unadjustedvolume) FILTER (WHERE close > 0 AND close < double('inf') AND unadjustedvolume > 0)
               AS traded_value
    FROM fact_stocks GROUP BY symbol, date
    UNION ALL
    SELECT symbol, time_published, 0, 1, NULL FROM dim_news
), months AS (
    SELECT symbol, trunc(day, 'month') AS month_start, sum(fact_rows) AS fact_rows, sum(news_rows) AS news_rows,
           sum(traded_value) AS traded_value
    FROM days WHERE symbol IS NOT NULL AND day IS NOT NULL GROUP BY ALL
)
SELECT sector, month_start, sum(fact_rows) AS fact_rows, count_if(fact_rows > 0) AS tickers,
       coalesce(sum(traded_value), 0) AS traded_value, sum(news_rows) AS news_rows
FROM months LEFT JOIN sectors USING (symbol) GROUP BY sector, month_start
"""


def run_sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a SQL query against the warehouse's tables and staging views."""
    registered_tables = warehouse.register_tables()
    for view in STAGING_VIEWS:
        if view.source.name in registered_tables:
            view.publish(warehouse)
    return warehouse.spark.sql(statement)


def read_view_ids(spark: SparkSession) -> DataFrame:
    """Return the `view_name`, binary `id` and `date` of every row in the session's staging views."""
    return union_all(
        spark.table(view.name).select(
            F.lit(view.name).alias("view_name"),
            F.unhex(view.id_column).alias("id"),
            "date",
        )
        for view in STAGING_VIEWS
    )


def diff_view_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarize the changes to each view between two snapshots. Empty views are reported with zero counts."""
    view_names = before.sparkSession.createDataFrame(
        [(view.name,) for view in STAGING_VIEWS], "view_name string"
    )
    old_rows = before.drop("date").withColumn("earlier", F.lit(1))
    new_rows = after.withColumn("rows", F.lit(1))
    by_id = union_all([view_names, old_rows, new_rows]).groupBy("view_name", "id")
    id_stats = by_id.agg(
        F.sum("earlier").alias("earlier"),
        F.sum("rows").alias("rows"),
        F.max("date").alias("date"),
    )
    return id_stats.groupBy("view_name").agg(
        F.coalesce(F.sum("earlier"), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_after"),
        (F.count("id") - F.count("earlier")).alias("ids_added"),
        (F.count("id") - F.count("rows")).alias("ids_removed"),
        F.max("date").alias("last_date"),
    )


def warehouse_sql_report(spark: SparkSession, folder: str) -> DataFrame:
    """Query monthly bar counts, traded value and news counts per sector from a new session after a build and merge."""
    export = Export(spark, folder)
    warehouse = export.scratch_warehouse(*[view.source for view in STAGING_VIEWS])
    run_models(warehouse)
    merge_deliveries(warehouse, export.read(INCOMING_BARS))
    return run_sql(
        Warehouse(create_isolated_session(spark), warehouse.root), MONTHLY_SECTOR_REPORT
    )


def staging_views_follow_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four staging views once and report how they change when another session loads archived payloads."""
    reader_session = create_isolated_session(spark)
    reader_warehouse = Export(reader_session, folder).scratch_warehouse(
        *[view.source for view in STAGING_VIEWS]
    )
    run_models(reader_warehouse, [view.name for view in STAGING_VIEWS])
    before = materialize(read_view_ids(reader_session).drop("date"))

    writer_warehouse = Warehouse(spark, reader_warehouse.root)
    load_feeds(Export(spark, folder).scratch_landing(*FEEDS), writer_warehouse, *FEEDS)
    forward_quotes(writer_warehouse)
    return diff_view_snapshots(before, read_view_ids(reader_session))
