"""Scans of stored tables: Parquet folders, JDBC tables and SQL queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a stored Parquet table ``<base_dir>/<name>.parquet`` in full.

    Filters and projections applied later are pushed into the scan by the optimizer.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_query(spark: SparkSession, sql: str, views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load the result of a SQL query over named frames (registered as temporary views)."""
    for view, frame in (views or {}).items():
        frame.createOrReplaceTempView(view)
    return spark.sql(sql)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan a database table, split into ``num_partitions`` ranges of a numeric column when given."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Load the result of a query run by the database itself."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def range_predicates(column: str, bounds: Sequence[int]) -> list[str]:
    """SQL predicates that split a numeric column into ranges with nothing lost or doubled.

    ``bounds`` are the inner cut points, ascending. The first range also takes
    nulls, the last everything at or above the last cut. With no cut points
    there is one range holding every row.
    """
    if not bounds:
        return ["1 = 1"]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(bounds, bounds[1:])]
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def even_cut_points(lower: int, upper: int, num_ranges: int) -> list[int]:
    """Inner cut points that split ``[lower, upper]`` into ``num_ranges`` ranges of equal width."""
    if num_ranges <= 1 or upper <= lower:
        return []
    width = (upper - lower) / num_ranges
    cuts = sorted({int(lower + width * i) for i in range(1, num_ranges)})
    return [c for c in cuts if lower < c <= upper]


def read_jdbc_in_ranges(
    spark: SparkSession, url: str, table: str, column: str, bounds: Sequence[int], properties: dict[str, str] | None = None
) -> DataFrame:
    """Scan a database table with one partition per range of ``column``; each range is its own query."""
    return spark.read.jdbc(url, table, predicates=range_predicates(column, bounds), properties=properties or {})


def scan_in_ranges(frame: DataFrame, column: str, num_ranges: int, then: Sequence[str] = ()) -> DataFrame:
    """Read a table once and deal its rows out to ``num_ranges`` partitions by ranges of ``column``.

    Rows with the same value are split by ranges of the columns in ``then``.
    """
    return frame.repartitionByRange(num_ranges, column, *then)
