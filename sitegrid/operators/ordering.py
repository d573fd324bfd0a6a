"""Exact consecutive numbering without gathering a group or the whole table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitegrid.functions.frames import set_columns
from sitegrid.session import reliable_checkpoint

_LOCAL_BITS = 33


def consecutive_index(df: DataFrame, order: list[Column | str], name: str = "_index") -> DataFrame:
    """Adds ``name``: 1, 2, 3, ... in ``order`` over the whole DataFrame.

    The rows are range-sorted across partitions, tagged with their partition and position
    in it, and materialized in the checkpoint folder so the tags are stable. Each row's
    index is then its partition's offset (a running sum over one count per partition,
    broadcast) plus its position.
    """
    tagged = reliable_checkpoint(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright("_mid", _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)
    counts = tagged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    j = tagged.withColumn("_p", part).join(F.broadcast(offsets), "_p")
    return set_columns(j, {name: F.col("_off") + local + 1}).drop("_p", "_off", "_mid")
