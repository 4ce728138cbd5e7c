"""Audits that inspect payloads without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions import json_values as js
from tapehouse.ingest.verdicts import (
    ACCEPTED,
    REJECTED,
    SKIPPED,
    validate_payloads,
    resolve_payload_statuses,
)
from tapehouse.operators.joins import lookup_join, union_all
from tapehouse.session import materialize
from tapehouse.sources.feeds import FEEDS, NEWS, Feed, news_entries
from tapehouse.sources.tables import read_table


def dry_run(feed: Feed, payloads: DataFrame) -> DataFrame:
    """Count the payloads a load would accept, skip and reject, and the rows it would append, per fetch date."""
    return (
        resolve_payload_statuses(feed, validate_payloads(feed, feed.records(payloads)))
        .groupBy(F.lit(feed.name).alias("feed"), "fetch_date")
        .agg(
            F.count("*").alias("payloads"),
            *[
                F.count_if(F.col("status") == status).alias(status)
                for status in (ACCEPTED, SKIPPED, REJECTED)
            ],
            F.sum("row_count").alias("loadable_rows"),
        )
    )


def profile_payload_fields(feed: Feed, payloads: DataFrame) -> DataFrame:
    """Count records per field and JSON type, and flag whether the load reads each field.

    Includes all records, even those from rejected payloads and articles that a load would exclude.
    """
    entry_schema = f"map<string, {js.ANY_VALUE}>"
    entries = (
        news_entries(payloads, entry_schema, limit=None)
        if feed is NEWS
        else feed.entries(payloads, entry_schema)
    )
    return (
        entries.select(F.inline(js.object_entries("entry")).alias("field", "value"))
        .groupBy(
            F.lit(feed.name).alias("feed"),
            "field",
            js.json_type(F.col("value")).alias("json_type"),
        )
        .agg(F.count("*").alias("records"))
        .withColumn("expected", F.col("field").isin(*feed.fields))
    )


def hash_payload_bodies(feed: Feed, payloads: DataFrame) -> DataFrame:
    """Replace each payload's body with its SHA-256 `hash`, dropping payloads with a null body."""
    payloads_with_body = payloads.filter(F.col("body").isNotNull())
    digest = F.unhex(F.sha2("body", 256))
    return payloads_with_body.select(
        F.lit(feed.name).alias("feed"), "payload_id", "fetched_at", digest.alias("hash")
    )


def find_duplicate_payloads(hashes: DataFrame) -> DataFrame:
    """Return payloads that duplicate an earlier body, with the id and fetch time of the first occurrence."""
    hashes = materialize(hashes)
    first_occurrences = hashes.groupBy("feed", "hash").agg(
        F.min(F.struct("fetched_at", "payload_id")).alias("first")
    )
    return (
        lookup_join(hashes, first_occurrences, ["feed", "hash"], "inner")
        .filter(F.col("payload_id") != F.col("first.payload_id"))
        .withColumns(
            {
                "first_payload_id": F.col("first.payload_id"),
                "first_fetched_at": F.col("first.fetched_at"),
            }
        )
        .drop("hash", "first")
    )


def payload_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report dry-run load results per fetch date for all four feeds."""
    return union_all(
        dry_run(feed, read_table(spark, folder, feed.payloads)) for feed in FEEDS
    )


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and JSON types of all four feeds to detect new fields and type changes."""
    return union_all(
        profile_payload_fields(feed, read_table(spark, folder, feed.payloads))
        for feed in FEEDS
    )


def repeated_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate API responses, which waste quota and, if loaded, leave duplicate rows in staging."""
    return find_duplicate_payloads(
        union_all(
            hash_payload_bodies(feed, read_table(spark, folder, feed.payloads))
            for feed in FEEDS
        )
    )
