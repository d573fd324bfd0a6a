"""The join that spreads heavy keys."""

from collections import Counter

from pyspark.sql import functions as F

from sitegrid.operators.joins import lookup


def test_lookup_matches_a_left_join(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 50 == 1, None).otherwise(F.col("id") % 400).alias("k"), "id")
    table = spark.range(0, 300).select(F.col("id").alias("k"), (F.col("id") * 2).alias("twice"))
    got = Counter(map(tuple, lookup(rows, table, ["k"], share=100).collect()))
    assert got == Counter((r.k, r.id, 2 * r.k if r.k is not None and r.k < 300 else None) for r in rows.collect())
