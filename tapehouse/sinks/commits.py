"""The commit log: manifest files that list the data folders in each table version.

Spark's `append` and `overwrite` modes modify a folder in place, so an interrupted job leaves partial output.
Instead, each change is written to a new folder, and a numbered commit file then lists the active folders:

    fact_stocks/write=000001-3fa85f64/date=2025-01-02/part-....parquet
    fact_stocks/write=000002-9b1deb4d/date=2025-01-03/part-....parquet
    fact_stocks/_commits/000002.json

Until the commit file exists, readers see the previous version. Data files are never moved or deleted, so a job can
read the table that it is overwriting, and a retried task sees the same input.

An append-only table writes to a hidden folder and renames it after the commit. Readers that list the table's folder
directly therefore see each committed row exactly once. Compacted copies remain hidden permanently.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import count
from typing import NamedTuple

from tapehouse.folders import Folder
from tapehouse.schemas import Partitioning

WRITE_PREFIX = "write="
HIDDEN_PREFIX = "_write-"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partition = date | int | tuple | None


class BatchId(NamedTuple):
    """Idempotency key for a write that may be replayed. Batch numbers must be strictly increasing per writer."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version: column types, active and newly added folders, and each writer's last batch."""

    version: int = 0
    columns: dict[str, str] = field(default_factory=dict)
    partitioning: Partitioning | None = None
    folders: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    # Every external path ever attached, including those since rewritten by compaction.
    attached: list[str] = field(default_factory=list)

    @classmethod
    def load(cls, table_root: Folder, version: int) -> Commit:
        metadata = json.loads(table_root.read_text(_commit_path(version)))
        return cls(
            **{
                **metadata,
                "partitioning": metadata["partitioning"]
                and Partitioning(**metadata["partitioning"]),
            }
        )

    def save(self, table_root: Folder) -> None:
        """Write the commit file. Fails if a concurrent writer has already committed this version."""
        table_root.create_text(
            _commit_path(self.version), json.dumps(asdict(self), indent=1)
        )

    @property
    def added_partitions(self) -> set[Partition]:
        return set(map(partition_of, self.added))

    def includes(self, batch_id: BatchId | None) -> bool:
        return (
            batch_id is not None
            and self.batches.get(batch_id.writer, -1) >= batch_id.number
        )


def find_latest_version(table_root: Folder) -> int:
    """Return the latest version, or 0 if none. Uses binary search because streams create too many commits to list."""

    def is_missing(version: int) -> bool:
        return not table_root.has(_commit_path(version))

    upper_bound = next(2**power for power in count() if is_missing(2**power))
    return bisect_left(range(1, upper_bound), True, key=is_missing)


def is_own(folder: str) -> bool:
    """Return whether `folder` is managed by the table, as opposed to the full path of attached external data."""
    return folder.startswith((WRITE_PREFIX, HIDDEN_PREFIX))


def hidden(folder: str) -> str:
    """Return the folder's hidden name, which Spark's file listing ignores."""
    return folder.replace(WRITE_PREFIX, HIDDEN_PREFIX, 1)


def partition_of(folder: str) -> Partition:
    values = tuple(
        _parse_partition_value(name.partition("=")[2])
        for name in folder.split("/")[1:]
        if is_own(folder)
    )
    return values[0] if len(values) == 1 else values or None


def _parse_partition_value(text: str) -> date | int | None:
    if text == NULL_PARTITION:
        return None
    return int(text) if text.isdigit() else date.fromisoformat(text)


def _commit_path(version: int) -> str:
    return f"_commits/{version:06d}.json"
