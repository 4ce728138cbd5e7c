"""Compact a staging table and report its row and file counts before and after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.operators.joins import union_all
from tapehouse.schemas import HISTORICAL_DATA, INCOMING_BARS, get_date_column
from tapehouse.session import cached
from tapehouse.sinks.table import TARGET_FILE_BYTES, Table
from tapehouse.sources.exports import Export


def compact_and_report(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a table and return each month's row and file counts before and after, plus its distinct row count."""
    month = F.trunc(get_date_column(table.spec), "month").alias("month_start")

    def get_file_stats(phase: str) -> DataFrame:
        per_file = (
            table.read()
            .select(month, F.input_file_name().alias("file"))
            .groupBy("month_start", "file")
            .count()
        )
        return per_file.select(
            "month_start",
            F.col("count").alias(f"rows_{phase}"),
            F.lit(1).alias(f"files_{phase}"),
        )

    stats_before = get_file_stats("before")
    table.compact(target_bytes)
    distinct_rows = (
        table.read().distinct().select(month, F.lit(1).alias("distinct_rows"))
    )
    count_cols = (
        "rows_before",
        "rows_after",
        "distinct_rows",
        "files_before",
        "files_after",
    )
    by_month = union_all(
        [stats_before, get_file_stats("after"), distinct_rows]
    ).groupBy("month_start")
    return by_month.agg(*[F.sum(name).alias(name) for name in count_cols])


def compact_staging_table(
    spark: SparkSession, folder: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Append the incoming bars to the history table in nightly batches, compact it and return the monthly report."""
    export = Export(spark, folder)
    history = export.scratch_warehouse(HISTORICAL_DATA).table(HISTORICAL_DATA)
    received_day = F.unix_date(F.col("received_at").cast("date"))
    with cached(export.read(INCOMING_BARS).withColumn("night", received_day)) as bars:
        for (batch_day,) in sorted(bars.select("night").distinct().collect()):
            history.append(bars.filter(F.col("night") == batch_day))
    return compact_and_report(history, target_bytes)
