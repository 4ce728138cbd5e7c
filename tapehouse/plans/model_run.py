"""Build the seven warehouse models: first the staging views, then the core tables concurrently."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.errors import InvalidInput, ModelsFailed, TapehouseError
from tapehouse.models import staging
from tapehouse.models.dimensions import rebuild_dimension
from tapehouse.models.facts import refresh_fact
from tapehouse.models.staging import STAGING_VIEWS, StagingView
from tapehouse.operators.joins import union_all
from tapehouse.schemas import DIM_COMPANY, DIM_NEWS, FACT_STOCKS, TableSpec
from tapehouse.session import run_concurrently
from tapehouse.sinks.warehouse import Warehouse
from tapehouse.sources.exports import Export

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CoreModel:
    """A model materialized as a table. `rebuild` runs a full refresh; the optional `update` runs an incremental one."""

    table: TableSpec
    inputs: tuple[StagingView, ...]
    rebuild: Callable[[Warehouse], object]
    update: Callable[[Warehouse], object] | None = None

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def id_column(self) -> str:
        return self.inputs[0].id_column

    @property
    def materialization(self) -> str:
        return "incremental" if self.update else "table"

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(self.table)


def _build_dimension_model(table: TableSpec, view: StagingView) -> CoreModel:
    return CoreModel(table, (view,), partial(rebuild_dimension, table, view))


CORE_MODELS = (
    CoreModel(
        FACT_STOCKS,
        (staging.STG_HISTORICAL_DATA, staging.STG_DAILY_DATA),
        rebuild=partial(refresh_fact, full_refresh=True),
        update=refresh_fact,
    ),
    _build_dimension_model(DIM_COMPANY, staging.STG_COMPANY_INFO_DATA),
    _build_dimension_model(DIM_NEWS, staging.STG_NEWS_DATA),
)
MODELS = (*STAGING_VIEWS, *CORE_MODELS)
MODEL_NAMES = tuple(model.name for model in MODELS)


def run_models(
    warehouse: Warehouse,
    select: Collection[str] = MODEL_NAMES,
    *,
    full_refresh: bool = False,
) -> None:
    """Build the selected models and their upstream views. Publishing a view validates its source's columns."""
    if unknown := set(select) - set(MODEL_NAMES):
        raise InvalidInput(f"Unknown models: {', '.join(sorted(unknown))}")
    tables = [model for model in CORE_MODELS if model.name in select]
    views = [
        view
        for view in STAGING_VIEWS
        if view.name in select or any(view in model.inputs for model in tables)
    ]
    errors: dict[str, Exception] = {}

    def try_build(name: str, build: Callable[[Warehouse], object]) -> None:
        try:
            build(warehouse)
            log.info("Built %s", name)
        except Exception as error:
            log.error(
                "Could not build %s",
                name,
                exc_info=not isinstance(error, TapehouseError),
            )
            errors[name] = error

    def build_table(model: CoreModel) -> None:
        try_build(
            model.name,
            model.update if model.update and not full_refresh else model.rebuild,
        )

    run_concurrently(
        warehouse.spark, lambda view: try_build(view.name, view.publish), views
    )
    skipped = [
        model for model in tables if any(view.name in errors for view in model.inputs)
    ]
    run_concurrently(
        warehouse.spark,
        build_table,
        [model for model in tables if model not in skipped],
    )
    if errors:
        raise ModelsFailed(errors, [model.name for model in skipped]) from next(
            iter(errors.values())
        )


def build_model_report(
    warehouse: Warehouse, select: Collection[str] = MODEL_NAMES
) -> DataFrame:
    """Return one row per built model with its row count, distinct id count and date range."""
    return union_all(
        _summarize_model(model, warehouse) for model in MODELS if model.name in select
    )


def _summarize_model(model: StagingView | CoreModel, warehouse: Warehouse) -> DataFrame:
    return model.read(warehouse).agg(
        F.lit(model.name).alias("model"),
        F.lit(model.materialization).alias("materialization"),
        F.count("*").alias("row_count"),
        F.count_distinct(model.id_column).alias("id_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def run_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Build all seven models in a new warehouse and return summary statistics for each."""
    sources = [view.source for view in STAGING_VIEWS]
    warehouse = Export(spark, folder).scratch_warehouse(*sources)
    run_models(warehouse)
    return build_model_report(warehouse)
