"""Reference SQL definitions of the queries, which the tests run on DuckDB and compare with the Spark results.

Each is stored in the `sql` folder next to its query's module. A line such as `-- uses: prices, snapshots` declares
dependencies on other definitions, which are included as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement over the source tables, with dependencies inlined as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_SQL_FILES[cte_name].read_text()})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    lines = re.findall(r"^-- uses: (.+)$", _SQL_FILES[name].read_text(), re.MULTILINE)
    return [
        cte_name
        for line in lines
        for dep in line.split(", ")
        for cte_name in _resolve_dependencies(dep)
    ] + [name]
