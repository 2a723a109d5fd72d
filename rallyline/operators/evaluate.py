"""Keeping costly expressions from being computed more than once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(frame: DataFrame) -> DataFrame:
    """The same rows, with every column computed before anything later refers to it.

    The optimizer moves a filter below the projection that computes its inputs
    and copies their expressions into it, once per mention. For long chains of
    expressions, and for expressions used inside higher-order functions, that
    multiplies the work or exceeds the size limit of generated code. Filters do
    not move below a generator, so the rows pass through one that returns each
    row as it is.
    """
    return frame.select(F.inline(F.array(F.struct("*"))))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row.

    Functions over arrays are not compiled, so a column that their lambdas
    mention is computed anew at each mention and for each element. The variable
    of a lambda is not: the value becomes one, as the only element of an array.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
