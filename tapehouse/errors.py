"""Exceptions caused by a job's input or configuration. The CLI reports them without a traceback."""

from __future__ import annotations

from collections.abc import Collection, Mapping


class TapehouseError(Exception):
    """Base class for errors that abort a job with a user-facing message."""


class MissingInput(TapehouseError, LookupError):
    """A required table, model, folder or setting is missing."""


class InvalidInput(TapehouseError, ValueError):
    """The input data or an argument is invalid."""


class AmbiguousMerge(InvalidInput):
    """Multiple source rows match the same target row, so the merge result would depend on their order."""


class ModelsFailed(TapehouseError):
    """One or more models failed. Their downstream models were skipped, and all others were built."""

    def __init__(
        self, errors: Mapping[str, Exception], skipped: Collection[str]
    ) -> None:
        self.errors = dict(errors)
        self.skipped = list(skipped)
        lines = [f"{name} failed: {error}" for name, error in errors.items()]
        super().__init__(
            "\n".join([*lines, *[f"{name} was skipped" for name in skipped]])
        )
