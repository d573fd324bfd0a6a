"""What a key's rows looked like over time: the latest row, and periods of unchanged values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The whole row of each ``key`` that comes last by ``order``; nulls come first.

    An aggregation with a partial step, so a key with very many rows is reduced before it moves.
    """
    last = rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), F.struct(*order)).alias("_last"))
    return last.select("_last.*")


def unchanged_periods(rows: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """Longest runs of consecutive rows of one ``key`` with equal ``values`` (null equals null).

    Rows stand in ``order``, whose columns together are unique for a key. Returns ``key``,
    ``version`` (from 1), the ``order`` columns of the run's first row, ``values`` and ``n_rows``.
    A value that returns later opens a new run. Rows move once, by key; a task sorts a key's
    rows on disk if need be and never holds them all.
    """
    by_key = Window.partitionBy(key).orderBy(*order)
    now = F.struct(*values)
    marked = rows.select(key, *order, *values, F.lag(now).over(by_key).eqNullSafe(now).alias("_same"))
    opened = F.count_if(~F.col("_same")).over(by_key.rowsBetween(Window.unboundedPreceding, 0))
    runs = marked.withColumn("version", opened.cast("int")).groupBy(key, "version")
    firsts = runs.agg(F.min(F.struct(*order, *values)).alias("_first"), F.count("*").alias("n_rows"))
    return firsts.select(key, "version", "_first.*", "n_rows")
