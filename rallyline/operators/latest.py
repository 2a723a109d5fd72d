"""Keep one row per key: the latest version of a record.

The choice is an aggregate, not a ranking window. ``max`` over a struct whose
first fields are the ordering columns is combined on the map side, so a key
that holds a large share of all rows (a re-polled live match, say) is reduced
to one row per input task before the shuffle, and no single task ever has to
sort all rows of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PICK = "_latest"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys``: the row greatest by ``order``, then by the remaining columns.

    Comparison follows Spark's ordering with nulls lowest. Remaining columns
    break ties in their table order, so the result is deterministic even
    when rows tie on ``order``. Null keys form a group of their own. Output
    columns are ``columns`` (default: all, in table order).
    """
    keys, order = list(keys), list(order)
    out_cols = list(columns) if columns is not None else df.columns
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    picked = df.groupBy(*keys).agg(F.max(packed).alias(_PICK))
    flat = picked.select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in order + rest])
    return flat.select(*out_cols)


def latest_value_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str) -> DataFrame:
    """The value of ``value`` on each key's latest row by ``order`` (ties: greatest value)."""
    packed = F.struct(*[F.col(c) for c in order], F.col(value))
    return df.groupBy(*keys).agg(F.max(packed)[value].alias(value))
