"""File sources for Structured Streaming."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tapehouse.folders import Folder
from tapehouse.operators.joins import union_all
from tapehouse.schemas import TableSpec

# Process large backlogs in micro-batches of this size, so a failure only reprocesses one batch.
BYTES_PER_BATCH = 256 * 2**30


def create_stream_reader(spark: SparkSession, spec: TableSpec) -> DataStreamReader:
    """Create a stream reader with effectively no file age limit.

    By default, Spark ignores files more than a week older than the latest one, such as a restored backup.
    """
    return spark.readStream.schema(spec.schema).option("maxFileAge", "36500d")


def stream_parquet(spark: SparkSession, spec: TableSpec, *paths: str) -> DataFrame:
    """Stream the given Parquet files or folders, processing each file once.

    Paths on the same file system form one glob pattern, and thus one source, so a stream can resume with more paths.
    """
    paths_by_file_system = defaultdict(list)
    for path in paths:
        file_system, subpath = re.fullmatch(
            r"([^/]*(?://[^/]*)?)/(.*)", Folder(spark, path).path, re.DOTALL
        ).groups()
        paths_by_file_system[file_system].append(subpath)
    options = {"maxBytesPerTrigger": BYTES_PER_BATCH, "recursiveFileLookup": "true"}
    patterns = (
        f"{file_system}/{{{','.join(subpaths)}}}"
        for file_system, subpaths in paths_by_file_system.items()
    )
    return union_all(
        create_stream_reader(spark, spec).options(**options).parquet(pattern)
        for pattern in patterns
    )
