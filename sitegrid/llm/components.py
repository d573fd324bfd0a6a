"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegrid.session import scratch_path


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared scratch folder, read back.

    Steps that repeat start from files: a checkpoint would carry the conditions of all earlier
    steps into the next plan, which grows beyond measure within ten rounds.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def nearer(links: DataFrame, turn: int = 0) -> DataFrame:
    """``node`` and ``to``: every node's first neighbour in an order drawn for the turn.

    A node that comes before all its neighbours is left out. Where the neighbour has a first
    neighbour itself the node goes there at once, up to four steps on.
    """
    place = lambda x: F.struct(F.xxhash64(F.lit(turn), x), x.alias("id"))
    both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
    first = both.groupBy(F.col("l.a").alias("node")).agg(F.min(place(F.col("l.b"))).alias("first"))
    near = first.select("node", F.least(place(F.col("node")), F.col("first"))["id"].alias("to")).where("node != to")
    for _ in range(2):
        near = moved(near, near, "to")
    return near


def moved(rows: DataFrame, near: DataFrame, column: str) -> DataFrame:
    """``rows`` with the nodes in ``column`` replaced by where they went."""
    steps = near.select(F.col("node").alias("_from"), F.col("to").alias("_to"))
    return rows.join(steps, rows[column] == steps["_from"], "left").withColumn(column, F.coalesce("_to", column)).drop("_from", "_to")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``to`` for every node of ``links`` (columns ``a`` and ``b``, both bigint).

    Two nodes go to the same one when links connect them. In each round the nodes move to a
    neighbour, and the links between what is left go on; a star is done in two rounds, a long
    chain loses a fixed share in each.
    """
    start = links = written(links.where("a != b").select("a", "b").distinct())
    moves: list[DataFrame] = []
    while not links.isEmpty():
        near = written(nearer(links, len(moves)))
        moves.append(near)
        links = written(moved(moved(links, near, "a"), near, "b").where("a != b").distinct())
    labels = start.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("to", F.col("node"))
    for near in moves:
        labels = moved(labels, near, "to")
    return labels
