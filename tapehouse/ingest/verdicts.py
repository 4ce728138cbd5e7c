"""Payload validation. Any error rejects the entire load it belongs to, without affecting other loads.

Statuses are computed on one summary row per payload. The records themselves are only filtered by the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.operators.joins import broadcast_if_small, lookup_join
from tapehouse.sources.feeds import Feed

ACCEPTED = "accepted"
SKIPPED = "skipped"
REJECTED = "rejected"


def validate_payloads(feed: Feed, records: DataFrame) -> DataFrame:
    """Return one row per payload `copy`, with its valid row count (`good_rows`) and first error message (`problem`)."""
    error = F.when(
        F.col("fault").isNotNull(),
        F.struct(*feed.positions, _describe_error(feed).alias("words")),
    )
    return records.groupBy(
        "copy", "payload_id", "load_id", "fetch_date", "body_hash", "unparsed"
    ).agg(
        F.count_if(F.col("is_entry") & F.col("fault").isNull()).alias("good_rows"),
        F.min(error)["words"].alias("problem"),
    )


def resolve_payload_statuses(
    feed: Feed, validated: DataFrame, log: DataFrame | None = None
) -> DataFrame:
    """Return each payload's `status`, `reason` (null if accepted) and the `row_count` to load.

    A multi-payload load is evaluated once. A payload is rejected if `log` shows its load as accepted or rejected.
    """
    if feed.loads_span_payloads:
        validated = _propagate_load_errors(validated, log)
    status = (
        F.when(F.col("problem").isNotNull(), REJECTED)
        .when(F.col("unparsed").isNotNull(), SKIPPED)
        .otherwise(ACCEPTED)
    )
    return validated.select(
        "copy",
        "payload_id",
        "load_id",
        "fetch_date",
        status.alias("status"),
        F.coalesce("problem", "unparsed").alias("reason"),
        F.when(status == ACCEPTED, F.col("good_rows")).otherwise(0).alias("row_count"),
    )


def without_copies(records: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the records of the `excluded` payload copies. A small exclusion list is broadcast to avoid a shuffle."""
    return lookup_join(
        records, broadcast_if_small(excluded.select("copy")), ["copy"], "left_anti"
    )


def _describe_error(feed: Feed) -> Column:
    """Build an error message, such as 'ticker 2, day 14, close is missing or unreadable'."""
    position_labels = [
        F.concat(F.lit(f"{name.removesuffix('_position')} "), name)
        for name in feed.positions
    ]
    message = F.when(F.col("fault") == "body", "body has another shape").otherwise(
        F.concat("fault", F.lit(" is missing or unreadable"))
    )
    return F.coalesce("unparsed", F.concat_ws(", ", *position_labels, message))


def _propagate_load_errors(validated: DataFrame, log: DataFrame | None) -> DataFrame:
    """Set `problem` on valid payloads whose load has an error or is already complete. Failed requests are unchanged."""
    invalid_reason = F.concat(
        F.lit("its run holds the faulty payload "), F.min("payload_id")
    )
    error_dfs = [
        validated.filter(F.col("problem").isNotNull())
        .groupBy("load_id")
        .agg(invalid_reason.alias("charge"))
    ]
    if log is not None:
        completed_reason = F.concat(F.lit("its run was already "), F.min("status"))
        error_dfs.append(
            log.filter(F.col("status") != SKIPPED)
            .groupBy("load_id")
            .agg(completed_reason.alias("charge"))
        )
    error = F.coalesce("problem", F.when(F.col("unparsed").isNull(), F.col("charge")))
    for error_df in error_dfs:
        validated = (
            lookup_join(validated, error_df, ["load_id"])
            .withColumn("problem", error)
            .drop("charge")
        )
    return validated
