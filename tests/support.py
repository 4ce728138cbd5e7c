"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapehouse.definitions import build_definition_sql
from tapehouse.folders import Folder
from tapehouse.schemas import INCOMING_BARS, STAGING_TABLES, TICKER_UNIVERSE, TableSpec
from tapehouse.sources.feeds import FEEDS

SOURCE_TABLES = (
    *[feed.payloads for feed in FEEDS],
    *STAGING_TABLES,
    INCOMING_BARS,
    TICKER_UNIVERSE,
)
SLOW_PLAN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def create_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the spec's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema))


def create_df(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(spec, rows), spec.schema)


def create_df_from_tuples(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    spec = TableSpec("literal", StructType.fromDDL(schema))
    return create_df(spark, spec, [dict(zip(spec.columns, row)) for row in rows])


def append_stream_file(folder: Path, spec: TableSpec, rows: Iterable[Mapping]) -> None:
    """Append a Parquet file to an export table as new streaming input."""
    table_dir = folder / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(spec, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


@contextmanager
def crash_at(table: str, after: int = 0) -> Iterator[None]:
    """Allow `after` writes to `table`, then expect a simulated crash that leaves the next on disk but uncommitted."""
    create_text = Folder.create_text
    successful_writes = []

    def failing_create_text(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table}"):
            if len(successful_writes) == after:
                raise OSError("simulated crash")
            successful_writes.append(name)
        create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Folder, "create_text", failing_create_text)
        yield


def write_export(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write an export with the given rows and return its path. All other source tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for spec in SOURCE_TABLES:
        pq.write_table(
            create_arrow_table(spec, tables.get(spec.name, [])),
            folder / f"{spec.name}.parquet",
        )
    return str(folder)


def run_sql_definition(name: str, folder: str | Path) -> pa.Table:
    """Run a query's SQL definition against an export in DuckDB."""
    with duckdb.connect() as conn:
        for spec in SOURCE_TABLES:
            conn.execute(
                f"CREATE TABLE {spec.name} AS SELECT * FROM '{folder}/{spec.name}.parquet'"
            )
        return conn.sql(build_definition_sql(name)).to_arrow_table()


def to_sorted_tuples(data: DataFrame | pa.Table, *column_names: str) -> list[tuple]:
    """Return the selected columns (default: all) as sorted row tuples, with nulls first and timestamps in UTC."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    columns = [table[name].to_pylist() for name in column_names or table.column_names]
    normalized = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in c
        ]
        for c in columns
    ]
    return sorted(zip(*normalized), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def compute_exact_pagerank(weights: np.ndarray) -> np.ndarray:
    """Compute PageRank for a symmetric edge weight matrix by solving the linear system directly."""
    adjacency = np.where(weights.any(axis=0), weights, 1)
    damped_transition = 0.85 * adjacency / adjacency.sum(axis=0)
    return np.linalg.solve(
        np.eye(len(weights)) - damped_transition,
        np.full(len(weights), 0.15 / len(weights)),
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query in the block, including writes."""
    plans = []
    store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsList(store.executionsCount() - 1, 1).head().executionId()

    start_id = run_marker_query()
    yield plans
    plans += [
        store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in range(start_id + 1, run_marker_query())
    ]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (
            (False, 0)
            if value is None
            else (True, 0 if isinstance(value, float) else value)
        )
        for value in row
    ]
    return non_float_key, [
        (1, 0) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted
