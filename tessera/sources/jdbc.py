"""JDBC tables: parallel split reads and appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, split_column: str, lower: int,
              upper: int, partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range splits of ``split_column``.

    Each task reads one stride of ``[lower, upper]``; rows outside the bounds
    are read by the first and last split, so every row is read exactly once.
    Column pruning and simple filters are pushed into the database query.
    """
    return spark.read.jdbc(url, table, column=split_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions,
                           properties=properties or {})


def split_bounds(df: DataFrame, column: str) -> tuple[int, int]:
    """Smallest and largest value of ``column`` (one small aggregate query)."""
    row = df.selectExpr(f"min({column})", f"max({column})").first()
    return int(row[0] or 0), int(row[1] or 0)


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                column_types: str | None = None) -> None:
    """Insert the rows of ``df`` into the named columns of ``table``.

    ``column_types`` sets database column types if the table is created.  A
    retried task can insert its rows twice; load into a staging table and
    merge when that matters.
    """
    writer = df.write.mode("append")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})
