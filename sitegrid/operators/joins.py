"""Joins that know their heavy keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAVY_SHARE = 1000  # a key is heavy when it holds more than one in so many rows


def lookup(rows: DataFrame, table: DataFrame, keys: list[str], share: int = HEAVY_SHARE) -> DataFrame:
    """Every row of ``rows`` with the columns of ``table``, which has one row for each key.

    Rows without a partner get nulls. A key that holds more than one in ``share`` rows is
    joined by broadcast, of which there are fewer than ``share``; all others by a shuffle, in
    which no key can outgrow a task. Rows whose key is heavy or null are spread over all tasks.
    """
    values = [c for c in table.columns if c not in keys]
    total = rows.count()
    heavy = rows.groupBy(*keys).count().where(F.col("count") * share > total).select(*keys)
    packed = table.select(*keys, F.struct(*(table[c] for c in values)).alias("_value"))
    hot = packed.join(F.broadcast(heavy), keys, "left_semi").withColumnRenamed("_value", "_hot")
    apart = F.col("_hot").isNotNull()
    for k in keys:
        apart = apart | F.col(k).isNull()
    spread = F.pmod(F.xxhash64(*(F.col(c) for c in rows.columns)), F.lit(65536)) + 1
    marked = rows.join(F.broadcast(hot), keys, "left").withColumn("_place", F.when(apart, spread).otherwise(F.lit(0).cast("bigint")))
    cold = packed.withColumn("_place", F.lit(0).cast("bigint"))
    joined = marked.join(cold, [*keys, "_place"], "left").withColumn("_found", F.coalesce("_hot", "_value"))
    return joined.select(*rows.columns, *(F.col("_found")[c].alias(c) for c in values))
