"""End-to-end warehouse job: load the four feeds, build all models and report how each table changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tapehouse.ingest.loads import load_feeds
from tapehouse.operators.joins import union_all
from tapehouse.plans.feed_flows import forward_quotes
from tapehouse.plans.model_run import run_models
from tapehouse.schemas import (
    CORE_TABLES,
    DATE,
    INTEGER,
    STAGING_TABLES,
    TEXT,
    TableSpec,
    columns,
    get_date_column,
)
from tapehouse.sinks.commits import BatchId
from tapehouse.sinks.table import Table
from tapehouse.sinks.warehouse import Warehouse
from tapehouse.sources.exports import Export
from tapehouse.sources.feeds import FEEDS
from tapehouse.sources.landing import Landing

# The counted table `version` and its `last_date` are optional. Without them, the run needs a second full count.
RUN_STARTS = TableSpec(
    "warehouse_run_starts",
    columns(run_id=TEXT, table_name=TEXT, rows_before=INTEGER),
    lineage=columns(version=INTEGER, last_date=DATE),
)


def get_table_stats(
    warehouse: Warehouse, previous_stats: DataFrame | None = None
) -> DataFrame:
    """Return the `version`, `row_count` and `last_date` of each staging and core table. Missing tables count as empty.

    Tables with only appends since `previous_stats` was computed are read incrementally.
    """
    by_name = {}
    if previous_stats is not None:
        # Collect dates as epoch days because stored dates can exceed Python's maximum year of 9999.
        stats = previous_stats.select(
            "table_name",
            "version",
            "row_count",
            F.unix_date("last_date").alias("last_day"),
        )
        by_name = {
            row.table_name: row for row in stats.collect() if row.version is not None
        }
    return union_all(
        _compute_stats(warehouse.table(spec), by_name.get(spec.name))
        for spec in (*STAGING_TABLES, *CORE_TABLES)
    )


def _compute_stats(table: Table, previous_stats: Row | None) -> DataFrame:
    row_count = F.count("*")
    last_date = F.max(get_date_column(table.spec))
    if previous_stats and table.only_appended_since(previous_stats.version):
        df = table.read_since(previous_stats.version)
        row_count += previous_stats.row_count
        last_date = F.greatest(
            last_date, F.date_from_unix_date(F.lit(previous_stats.last_day))
        )
    else:
        df = table.read()
    return df.agg(
        F.lit(table.spec.name).alias("table_name"),
        F.lit(table.head.version).alias("version"),
        row_count.alias("row_count"),
        last_date.alias("last_date"),
    )


def run_warehouse(
    landing: Landing, warehouse: Warehouse, run_id: str, *, full_refresh: bool = False
) -> DataFrame:
    """Load all landed payloads, build the models and return each table's row count before and after.

    The initial counts are persisted under `run_id`, so a restart with the same id produces the same report.
    """
    run_starts = warehouse.table(RUN_STARTS)
    stats = get_table_stats(warehouse).withColumns(
        {"run_id": F.lit(run_id), "rows_before": F.col("row_count")}
    )
    commit = run_starts.append(stats, BatchId(run_id))
    stats_before = run_starts.read_since(commit.version - 1, lineage=True).filter(
        F.col("run_id") == run_id
    )

    load_feeds(landing, warehouse, *FEEDS)
    forward_quotes(warehouse)
    run_models(warehouse, full_refresh=full_refresh)

    stats_after = get_table_stats(
        warehouse, stats_before.withColumnRenamed("rows_before", "row_count")
    )
    report = stats_before.select("table_name", "rows_before").join(
        stats_after, "table_name"
    )
    return report.select(
        "table_name", "rows_before", F.col("row_count").alias("rows_after"), "last_date"
    )


def run_warehouse_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full job with the archived payloads, on a warehouse built from the exported staging tables."""
    export = Export(spark, folder)
    warehouse = export.scratch_warehouse(*STAGING_TABLES)
    run_models(warehouse)
    return run_warehouse(
        export.scratch_landing(*FEEDS), warehouse, run_id="archived payloads"
    )
