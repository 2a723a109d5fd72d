"""Joins that stay balanced when one key holds a large share of the rows.

A match polled many times appears as many copies of its points, and one set
of such a match can hold a large share of all point rows. Adaptive execution
splits skewed join partitions by their shuffled bytes, but copies compress so
well that such a partition may not look large in bytes while it still holds
the rows. The join here therefore splits hot keys explicitly, from row counts.

The small side holds one row per key and knows how many big-side rows each
key has. Keys with more than ``spread_rows`` rows are hot, the largest
``MOST_HOT_KEYS`` of them at most. That bounds the list of hot keys, so it is
broadcast to tag the big side without a shuffle; a key beyond it is joined in
one task, like any other. The big side's rows
of a hot key are spread over ``ceil(rows / spread_rows)`` buckets by a hash
of the whole row; the small side's row for that key is repeated once per
bucket. Every other key keeps bucket 0 and joins as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SPREAD_ROWS = 1_000_000
MOST_HOT_KEYS = 100_000
_BUCKETS = "_buckets"
_BUCKET = "_bucket"


def _key_match(left: str, right: str, keys: Sequence[str], null_safe: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        lc, rc = F.col(f"{left}.{k}"), F.col(f"{right}.{k}")
        c = lc.eqNullSafe(rc) if k in null_safe else lc == rc
        cond = c if cond is None else cond & c
    return cond


def spread_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    rows: str,
    how: str = "left",
    null_safe: Sequence[str] = (),
    spread_rows: int = DEFAULT_SPREAD_ROWS,
    hint: str | None = "merge",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join ``big`` with ``small`` (one row per key, ``rows`` = big-side rows of the key).

    Returns the big side's columns followed by the small side's non-key
    columns (``rows`` excluded). ``how`` is ``left``, ``inner`` or
    ``left_semi`` (big-side columns only). Rows of a hot key are dealt out by a
    hash of the ``spread_by`` columns (default all), which should differ among
    them; naming a few spares the scan the others.
    """
    keys = list(keys)
    carried = [c for c in small.columns if c not in keys and c != rows]
    largest = small.where(F.col(rows) > spread_rows).orderBy(F.col(rows).desc(), *keys).limit(MOST_HOT_KEYS)
    hot = largest.select(*keys, F.ceil(F.col(rows) / F.lit(spread_rows)).cast("int").alias(_BUCKETS))
    b, h = big.alias("b"), F.broadcast(hot).alias("h")
    tagged = b.join(h, _key_match("b", "h", keys, null_safe), "left").select(
        "b.*",
        F.when(F.col(f"h.{_BUCKETS}").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64(*[F.col(f"b.{c}") for c in spread_by or big.columns]), F.col(f"h.{_BUCKETS}")))
        .cast("int")
        .alias(_BUCKET),
    )
    s, h2 = small.alias("s"), F.broadcast(hot).alias("h")
    repeated = s.join(h2, _key_match("s", "h", keys, null_safe), "left").select(
        *[F.col(f"s.{c}").alias(c) for c in keys + carried],
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col(f"h.{_BUCKETS}"), F.lit(1)) - 1)).alias(_BUCKET),
    )
    if hint:
        repeated = repeated.hint(hint)
    t, r = tagged.alias("t"), repeated.alias("r")
    cond = _key_match("t", "r", keys, null_safe) & (F.col(f"t.{_BUCKET}") == F.col(f"r.{_BUCKET}"))
    joined = t.join(r, cond, how)
    if how == "left_semi":
        return joined.select(*[F.col(f"t.{c}") for c in big.columns])
    return joined.select(*[F.col(f"t.{c}") for c in big.columns], *[F.col(f"r.{c}") for c in carried])
