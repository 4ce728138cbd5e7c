"""Spark session helpers: configuration, shared scratch space, checkpointing, caching and concurrent jobs."""

from __future__ import annotations

import io
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar
from zipfile import ZipFile

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tapehouse.errors import MissingInput
from tapehouse.folders import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

# Recommended defaults for all jobs. None is required for correctness.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("tapehouse").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same SparkContext and configuration as `spark`, but without its temporary views."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


@contextmanager
def default_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Set a config value for the duration of the block, unless the session already sets it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise MissingInput(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tapehouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/tapehouse-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so Python workers can import it without installing it. No-op if already distributed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if not package_dir.is_dir() or any(
        Path(path).name.startswith(package_dir.name) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    archive_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = Folder(spark, get_shared_folder(spark))
    folder.write_bytes(archive_name, buffer.getvalue())
    sc.addPyFile(f"{folder.path}/{archive_name}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame, at_once: bool = True) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost cache blocks are recomputed from lineage.

    Caching is eager by default (`at_once`), because two branches of one plan would otherwise both compute `rows`.
    """
    rows.persist()
    try:
        if at_once:
            rows.write.format("noop").mode("overwrite").save()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently. If any fail, the others finish before the first error is raised."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
