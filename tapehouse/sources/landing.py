"""The landing zone, which stores raw API responses before ingestion.

Each feed has a subfolder of JSON Lines files, which Spark can split across tasks. Each line is one envelope:

    {"payload_id": 7, "fetched_at": "2025-03-03T21:30:25.369596", "body": "<raw response text>"}

The response is stored as a string, so a malformed one cannot corrupt adjacent lines. An overview run's payloads are
validated together, so they must arrive in one file or one delivery. Any that arrive after validation are rejected.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.errors import MissingInput
from tapehouse.folders import Folder
from tapehouse.functions.json_values import ANY_LENGTH
from tapehouse.schemas import empty_dataframe
from tapehouse.sources.feeds import FEEDS, Feed
from tapehouse.sources.files import BYTES_PER_BATCH, create_stream_reader

# A malformed envelope means the landing zone itself is corrupt, so fail the job instead of skipping it.
_READ_OPTIONS = {"mode": "FAILFAST", "recursiveFileLookup": "true", **ANY_LENGTH}


class Landing:
    """A folder of raw payloads, with one subfolder per feed."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, feed: Feed) -> str:
        return f"{self.root}/{feed.name}"

    def has(self, feed: Feed) -> bool:
        return Folder(self.spark, self.root).has(feed.name)

    def deliver(self, feed: Feed, payloads: DataFrame) -> None:
        """Write payloads as one atomic delivery, so a running load never sees a partial write."""
        name = f"delivery-{uuid.uuid4().hex}"
        writer = payloads.to(feed.payloads.schema).write.option(
            "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        )
        writer.json(f"{self.path(feed)}/_{name}")
        Folder(self.spark, self.path(feed)).reveal(f"_{name}", name)

    def read(self, feed: Feed) -> DataFrame:
        """Read all of a feed's payloads. Raise `MissingInput` if no feed has a folder, which suggests a wrong path."""
        if not self.has(feed):
            if not any(map(self.has, FEEDS)):
                raise MissingInput(f"There are no payloads in {self.root}")
            return empty_dataframe(self.spark, feed.payloads.schema)
        return (
            self.spark.read.schema(feed.payloads.schema)
            .options(**_READ_OPTIONS)
            .json(self.path(feed))
        )

    def stream(self, feed: Feed) -> DataFrame:
        """Stream a feed's payloads, processing each file once. The stream can start before any have arrived."""
        reader = create_stream_reader(self.spark, feed.payloads).options(
            **_READ_OPTIONS
        )
        # A batch size limit could split a multi-payload load across micro-batches.
        if not feed.loads_span_payloads:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        if not self.has(feed):
            Folder(self.spark, self.root).make(feed.name)
        return reader.json(self.path(feed))


def read_saved_responses(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read raw API responses saved as `<payload id>.json`, using each file's UTC modification time as `fetched_at`.

    Overviews use one folder per run: `<run id>/<payload id>.json`. Any other file name fails the job.
    """

    def extract_id_from_path(pattern: str) -> Column:
        parsed_id = F.regexp_extract("path", pattern, 1).try_cast("bigint")
        return F.coalesce(
            parsed_id,
            F.raise_error(F.concat(F.lit("No id can be read from the path "), "path")),
        )

    envelope = {
        "payload_id": extract_id_from_path(r"/(\d+)\.json\z"),
        "fetched_at": F.convert_timezone(None, F.lit("UTC"), "modificationTime"),
        "body": F.col("content").cast("string"),
    }
    if feed.loads_span_payloads:
        envelope[feed.load_key] = extract_id_from_path(r"/(\d+)/[^/]+\z")
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files.withColumns(envelope).to(feed.payloads.schema)
