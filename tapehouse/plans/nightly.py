"""Backfill nightly fact refreshes, one night at a time.

Order matters because each refresh advances the high-water mark used to filter the next night's bars.
"""

from __future__ import annotations

import logging
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.models.facts import build_scratch_fact_warehouse, staged_bars
from tapehouse.operators.incremental import append_after_watermark, get_high_water_mark
from tapehouse.schemas import (
    DATE,
    FACT_STOCKS,
    HISTORICAL_DATA,
    INCOMING_BARS,
    INTEGER,
    TableSpec,
    columns,
)
from tapehouse.session import cached
from tapehouse.sinks.commits import BatchId
from tapehouse.sinks.warehouse import Warehouse
from tapehouse.sources.exports import Export

log = logging.getLogger(__name__)

NIGHTLY_RUNS = TableSpec(
    "nightly_runs",
    columns(
        night=DATE,
        mark_before=DATE,
        arrived=INTEGER,
        added=INTEGER,
        mark_after=DATE,
        fact_rows=INTEGER,
    ),
)


def catch_up(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Process each nightly batch in `deliveries` after the last logged run, and return the run log.

    A batch contains the bars received on one date and must be complete when it is processed. The writes to the
    history table, fact table and run log are each idempotent, so an interrupted batch is completed on restart.
    """
    history, fact, run_log = (
        warehouse.table(spec) for spec in (HISTORICAL_DATA, FACT_STOCKS, NIGHTLY_RUNS)
    )
    fact_count = None
    with cached(
        deliveries.withColumn("night", F.col("received_at").cast("date"))
    ) as bars:
        for batch_date, received_count in sorted(
            bars.groupBy("night").count().collect()
        ):
            batch_id = BatchId(NIGHTLY_RUNS.name, batch_date.toordinal())
            if run_log.head.includes(batch_id):
                continue
            history.append(bars.filter(F.col("night") == batch_date), batch_id)
            commit = append_after_watermark(
                fact, partial(staged_bars, warehouse), "date", batch_id
            )
            added_count = fact.read_added(commit).count()
            # Count the full table for the first batch only, then keep a running total.
            fact_count = (
                fact.read().count() if fact_count is None else fact_count + added_count
            )
            row = {
                "night": batch_date,
                "mark_before": get_high_water_mark(fact.before(commit), "date"),
                "arrived": received_count,
                "added": added_count,
                "mark_after": get_high_water_mark(fact, "date"),
                "fact_rows": fact_count,
            }
            run_log.append(
                warehouse.spark.createDataFrame(
                    pa.Table.from_pylist([row]), NIGHTLY_RUNS.schema
                ),
                batch_id,
            )
            log.info(
                "Night %s added %d of %d bars", batch_date, added_count, received_count
            )
    return run_log.read()


def replay_nightly_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the fact table once for each date on which incoming bars were received, and return the run log."""
    export = Export(spark, folder)
    return catch_up(build_scratch_fact_warehouse(export), export.read(INCOMING_BARS))
