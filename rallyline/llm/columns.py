"""Small helpers for joins: names that cannot clash, and broadcasts of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000


def fresh_name(frame: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``frame`` has that name (case ignored)."""
    taken = {c.lower() for c in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def small_side(frame: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``frame``, computed and stored, to be broadcast in a join if it has at most ``most_rows`` rows.

    The other side then stays where it is, however many of its rows share a key.
    A larger frame is joined by a shuffle, whose skewed partitions Spark splits.
    """
    stored = frame.checkpoint()
    return F.broadcast(stored) if stored.count() <= most_rows else stored
