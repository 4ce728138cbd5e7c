"""Lenient history loader, which quarantines invalid records instead of rejecting the whole payload.

It shares the load log with the strict loader, so each payload is loaded once, by whichever processes it first.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.json_values import ANY_VALUE, json_text, parse_value
from tapehouse.ingest.loads import inspected, load_log
from tapehouse.ingest.verdicts import ACCEPTED, REJECTED, without_copies
from tapehouse.operators.joins import union_all
from tapehouse.schemas import (
    DATE,
    HISTORICAL_DATA,
    TEXT,
    TableSpec,
    columns,
    concat_schemas,
)
from tapehouse.sinks.commits import BatchId
from tapehouse.sinks.streams import write_stream
from tapehouse.sinks.warehouse import Warehouse
from tapehouse.sources.exports import Export
from tapehouse.sources.feeds import (
    HISTORY,
    explode_history_days,
    history_ticker_type,
    parse_history_tickers,
)
from tapehouse.sources.landing import Landing

PARTLY_LOADED = "partly loaded"

# `json` is the smallest fragment containing the error: the day, the ticker with no array of days, or the whole body.
HISTORY_QUARANTINE = TableSpec(
    "history_quarantine",
    concat_schemas(
        HISTORICAL_DATA.lineage, columns(symbol=TEXT, date=DATE, fault=TEXT, json=TEXT)
    ),
)


def lenient_records(payloads: DataFrame) -> DataFrame:
    """Parse history payloads into records, keeping the source `json` of invalid ones."""
    ticker = parse_value(F.col("ticker"), history_ticker_type(ANY_VALUE))
    tickers = parse_history_tickers(payloads, ANY_VALUE).withColumns(
        {"part": F.col("ticker"), "ticker": ticker}
    )
    # Null out valid fragments before the explode, which would otherwise copy them to every daily row.
    fragment = F.when(F.col("fault") == "body", F.col("body")).otherwise(
        json_text(F.col("part"))
    )
    bad_fragment = F.when(F.col("ticker.historical").isNull(), fragment)
    day = parse_value(F.col("entry"), HISTORY.entry_type())
    entries = explode_history_days(
        tickers.withColumn("part", bad_fragment)
    ).withColumns({"day": F.col("entry"), "entry": day})
    source_json = F.when(F.col("is_entry"), json_text(F.col("day"))).otherwise(
        F.col("part")
    )
    records = HISTORY.typed(entries, "part", "day")
    return records.withColumn(
        "json", F.when(F.col("fault").isNotNull(), source_json)
    ).drop("part", "day")


def _load_batch(warehouse: Warehouse, payloads: DataFrame, batch: BatchId) -> None:
    log = warehouse.table(load_log(HISTORY))
    if log.head.includes(batch):
        return
    is_invalid = F.col("fault").isNotNull()
    with inspected(HISTORY, payloads, log, lenient_records) as parsed:
        records = without_copies(parsed.records, parsed.stale)
        warehouse.table(HISTORICAL_DATA).append(
            records.filter(F.col("is_entry") & ~is_invalid), batch
        )
        # A ticker with no symbol and an empty array of days is invalid, but has no data to quarantine.
        quarantined = records.filter(
            is_invalid & (F.col("is_entry") | (F.col("fault") != "symbol"))
        )
        warehouse.table(HISTORY_QUARANTINE).append(quarantined, batch)
        log.append(_get_lenient_statuses(parsed.new), batch)


def _get_lenient_statuses(validated: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("problem").isNull(), ACCEPTED)
        .when(F.col("good_rows") > 0, PARTLY_LOADED)
        .otherwise(REJECTED)
    )
    return validated.withColumn("status", status).withColumnsRenamed(
        {"problem": "reason", "good_rows": "row_count"}
    )


def load_history_leniently(landing: Landing, warehouse: Warehouse) -> None:
    """Append valid bars from the landing zone to `historical_data`, and invalid records to the quarantine table."""
    if landing.has(HISTORY):
        payloads = landing.stream(HISTORY)
        write_stream(
            payloads, warehouse, f"load_{HISTORY.name}", partial(_load_batch, warehouse)
        ).awaitTermination()
    warehouse.table(HISTORICAL_DATA).create()


def quarantine_history_records(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archived history leniently and return every record with its lineage; `fault` is null if valid."""
    warehouse = Warehouse.scratch(spark)
    load_history_leniently(Export(spark, folder).scratch_landing(HISTORY), warehouse)
    invalid = warehouse.table(HISTORY_QUARANTINE).read().drop("json")
    return union_all(
        [invalid, warehouse.table(HISTORICAL_DATA).read(lineage=True)]
    ).select(*invalid.columns)
