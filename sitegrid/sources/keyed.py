"""Projected full reads of keyed tables, from Parquet or a JDBC database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTING_COLUMNS = ["id", "source_iid", "organization_id"]


def scan_keyed_table(
    spark: SparkSession,
    source: str,
    columns: list[str],
    jdbc_table: str | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Every row of a keyed table, only ``columns`` read.

    ``source`` is a Parquet path, or a JDBC URL when ``jdbc_table`` is given; a JDBC read is
    split into ``partitions`` range reads over a numeric ``partition_column``, so no single
    connection pages through the whole table.
    """
    if jdbc_table is None:
        return spark.read.parquet(source).select(*columns)
    props = dict(properties or {})
    if partition_column and bounds:
        df = spark.read.jdbc(
            source,
            jdbc_table,
            column=partition_column,
            lowerBound=bounds[0],
            upperBound=bounds[1],
            numPartitions=partitions,
            properties=props,
        )
    else:
        df = spark.read.jdbc(source, jdbc_table, properties=props)
    return df.select(*columns)
