"""A Bloom filter on key columns, used to exclude non-matching rows before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.session import materialize

# Maximum number of 64-bit cells in the filter. This affects shuffle volume, never correctness.
FILTER_CELLS = 2**20
_BITS_PER_KEY = 3


class KeyFilter:
    """A null-safe Bloom filter that tests whether a row's key may be in a set, with no false negatives.

    Its size is bounded, so it is always broadcast. More keys only increase the false positive rate.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        key_hash = F.xxhash64(*keys)
        offsets = [
            F.shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        ]
        masks = [
            F.call_function("shiftleft", F.lit(1).cast("long"), offset)
            for offset in offsets
        ]
        self._cell = F.pmod(key_hash, F.lit(FILTER_CELLS))
        self._bits = reduce(lambda a, b: a.bitwiseOR(b), masks)
        self._cells = materialize(
            df.groupBy(self._cell.alias("_cell")).agg(
                F.bit_or(self._bits).alias("_bits")
            )
        )

    def mark(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column `name` that is false only if the row's key is definitely not in the filter."""
        joined = df.join(F.broadcast(self._cells), self._cell == F.col("_cell"), "left")
        all_bits_set = self._bits.bitwiseAND(F.col("_bits")).eqNullSafe(self._bits)
        return joined.withColumn(name, all_bits_set).drop("_cell", "_bits")

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key may be in the filter, including false positives."""
        return self.mark(df, "_candidate").filter("_candidate").drop("_candidate")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter (the complement of `candidates`)."""
        return self.mark(df, "_candidate").filter("NOT _candidate").drop("_candidate")
