"""Compare each query that can be expressed in SQL with its SQL definition, run on DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tapehouse.catalog import QUERIES
from tapehouse.definitions import has_definition
from tests.support import SLOW_PLAN_OPERATORS, get_physical_plan, write_export

# These queries report on a fixed list of items, so they return rows even for empty input.
ALWAYS_NONEMPTY_QUERIES = ("staging_views_follow_loads",)


@pytest.fixture(scope="module")
def exports(data_root, messy_export, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(data_root / "sf0.01"),
        "messy": messy_export,
        "empty": write_export(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def runs(request, spark, exports) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future with the rows and plan of each selected case. Small jobs mostly wait, so run them concurrently."""

    def run_query(name: str, export: str) -> tuple[pa.Table, str]:
        result_df = QUERIES[name](spark, exports[export])
        return result_df.toArrow(), get_physical_plan(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["export"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("export", ["messy", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if not has_definition(name)])
def test_query_without_sql_definition_returns_rows_unless_input_is_empty(
    runs, name, export
):
    result, plan = runs[name, export].result()
    assert (result.num_rows == 0) == (
        export == "empty" and name not in ALWAYS_NONEMPTY_QUERIES
    )
    assert not [operator for operator in SLOW_PLAN_OPERATORS if operator in plan]
