"""The news vendor's sentiment labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The valid labels, from most negative to most positive. Any other value is treated as unlabelled.
LABELS = ("Bearish", "Somewhat-Bearish", "Neutral", "Somewhat-Bullish", "Bullish")


def sentiment_score(label_col: str = "overall_sentiment_label") -> Column:
    """Map a label to a score from -2 (Bearish) to 2 (Bullish), or null if the label is invalid."""
    position = F.array_position(F.array(*map(F.lit, LABELS)), F.col(label_col))
    return F.when(position > 0, position - 1 - LABELS.index("Neutral")).cast("int")
