"""Near-duplicate embeddings: every pair of vectors above a cosine, by tiles in PCA order.

1. Equal vectors become one, with their number.
2. The principal components of all vectors order the dimensions: the first ones tell most.
   Splits along them cut the vectors into tiles of a few thousand.
3. Similar vectors are near each other, so a vector meets only the tiles within that distance
   of it. Vectors of two tiles that may meet form one small group for a task.
4. A group is compared by blocks. Products of the leading dimensions come first. What the
   others can add is bounded by the norms of the rest, and a block ends as soon as no pair can
   reach the threshold.
5. Groups return, for each vector with links, their number and one vector it is connected to.
   No list of pairs leaves a task, so thousands of near copies stay cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitegrid.llm.components import components, written
from sitegrid.operators.joins import lookup

TILE = 4096  # vectors of a tile, about
SAMPLE = 64  # vectors per tile that place the splits
MOST_TILES = 16_384  # the sample stays below a million vectors; beyond it tiles grow
BLOCK = 1024  # vectors compared with a tile at once
SLACK = 1e-9  # pairs this close to the threshold are computed again from the vectors as given


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix of unit vectors."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)  # squares of very large or small numbers stay finite
    return flat / np.sqrt((flat * flat).sum(1, keepdims=True))


def splits(sample: np.ndarray, depth: int) -> list[np.ndarray]:
    """For each level the places where its nodes are cut: medians along one dimension after the other."""
    node, found = np.zeros(len(sample), np.int64), []
    for level in range(depth):
        x = sample[:, level % sample.shape[1]]
        order = np.lexsort((x, node))
        ends = np.searchsorted(node[order], np.arange(2**level + 1))
        middle = np.minimum((ends[:-1] + ends[1:]) // 2, len(sample) - 1)
        found.append(x[order][middle])
        node = 2 * node + (x >= found[-1][node])
    return found


def tiles_near(points: np.ndarray, cuts: list[np.ndarray], reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a point's number and a tile that may hold points within ``reach`` of it; each point's own tile comes first."""
    row, node, gap = np.arange(len(points)), np.zeros(len(points), np.int64), np.zeros(len(points))
    for level, cut in enumerate(cuts):
        off = points[row, level % points.shape[1]] - cut[node]
        right = off >= 0
        # A dimension counts once: its gaps at deeper levels overlap with the first.
        far = gap + off * off if level < points.shape[1] else np.maximum(gap, off * off)
        cross = far <= reach * reach
        row, gap, node = np.append(row, row[cross]), np.append(gap, far[cross]), np.append(2 * node + right, (2 * node + ~right)[cross])
    return row, node


def _placed(rotation: np.ndarray, cuts: list[np.ndarray], reach: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = matrix(batch.column("vector")) @ rotation
            row, node = tiles_near(points, cuts, reach)
            home = node[: len(points)]
            order = np.argsort(row, kind="stable")
            ends = np.searchsorted(row[order], np.arange(len(points) + 1)).astype(np.int32)
            near = pa.ListArray.from_arrays(pa.array(ends), pa.array(node[order]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home), near], [*batch.schema.names, "home", "near"])

    return run


def similar(left: np.ndarray, right: np.ndarray, rotation: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """For blocks of ``left`` their first row and which rows of ``right`` have a cosine of ``least`` or more."""
    a, b, size = left @ rotation, right @ rotation, left.shape[1]
    steps = sorted({ceil(size / 4), ceil(size / 2), size})
    rest = [(np.sqrt((a[:, k:] ** 2).sum(1)), np.sqrt((b[:, k:] ** 2).sum(1))) for k in steps]
    for first in range(0, len(a), BLOCK):
        rows, columns, done = np.arange(first, min(first + BLOCK, len(a))), np.arange(len(b)), 0
        links, total = np.zeros((len(rows), len(b)), bool), np.zeros((len(rows), len(b)))
        for k, (rest_a, rest_b) in zip(steps, rest, strict=True):
            total = total + a[rows, done:k] @ b[columns, done:k].T
            may = total + rest_a[rows][:, None] * rest_b[columns] >= least - SLACK
            some, any_of = may.any(1), may.any(0)
            rows, columns, total, may, done = rows[some], columns[any_of], total[some][:, any_of], may[some][:, any_of], k
            if not len(rows):
                break
        else:
            i, j = np.nonzero(may & (total < least + SLACK))
            may[i, j] = np.einsum("ij,ij->i", left[rows[i]], right[columns[j]]) >= least
            links[np.ix_(rows - first, columns)] = may
        yield first, links


def joined(labels: np.ndarray, node: int, others: np.ndarray) -> None:
    """Gives ``node``, ``others`` and all that bear their labels the smallest of these."""
    have = np.append(labels[others], labels[node])
    if (low := have.min()) != have.max():
        labels[np.isin(labels, have)] = low


def _compared(rotation: np.ndarray, least: float) -> Callable[[tuple, pa.Table], pa.Table]:
    def run(key: tuple, group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        home = group["home"].to_numpy()
        side = [np.flatnonzero(home == key[i].as_py()) for i in (0, 1)]
        node, weight = group["node"].to_numpy(), group["copies"].to_numpy()
        counts, labels = np.zeros(len(node), np.int64), np.arange(len(node))
        if len(side[0]) and len(side[1]):
            unit = matrix(group["vector"].combine_chunks())
            same = key[0] == key[1]
            for first, links in similar(unit[side[0]], unit[side[1]], rotation, least):
                rows = side[0][first : first + len(links)]
                if same:
                    links[np.arange(len(links)), np.arange(first, first + len(links))] = False
                else:
                    counts[side[1]] += weight[rows] @ links
                counts[rows] += links @ weight[side[1]]
                for i in np.flatnonzero(links.any(1)):
                    joined(labels, rows[i], side[1][links[i]])
        found = np.flatnonzero(counts)
        return pa.table({"node": node[found], "links": counts[found], "to": node[labels[found]]})

    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95, tile: int = TILE) -> DataFrame:
    """``id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two vectors are linked when their cosine is ``least`` (over 0) or more. ``component_id`` is
    the smallest id that links lead to. A vector that is null, empty, all zeros or holds a null
    or a number that isn't finite has no links, nor have vectors of different lengths with each
    other. Rows that repeat an id count as vectors of their own; a null id is never the
    smallest unless all are null. Other columns are not read.
    """
    given = F.col(vector_col).cast("array<double>")
    good = F.forall(given, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(given, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.when(good, F.col(vector_col)).alias("vector"))
    key = [F.when(F.col("vector").isNotNull(), F.xxhash64(F.lit(i), "vector")).alias(f"key{i}") for i in (0, 1)]
    keyed = rows.select("id", "vector", *key)
    equal = keyed.where("vector is not null").groupBy("key0", "key1").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    distinct = written(equal.withColumn("node", F.monotonically_increasing_id()).withColumn("size", F.size("vector")))
    links = None
    for size, n in sorted(distinct.groupBy("size").count().collect()):  # as many rows as lengths
        part = distinct.where(F.col("size") == size)
        found = _links(part, n, size, least, tile)
        links = found if links is None else links.unionByName(found)
    if links is None:
        return keyed.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = written(links)
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    labels = components(links.select(F.col("node").alias("a"), F.col("to").alias("b")))
    nodes = distinct.select("node", "key0", "key1", "id", "copies").join(counts, "node", "left").join(labels, "node", "left")
    nodes = written(nodes.withColumn("to", F.coalesce("to", "node")))
    least_id = nodes.groupBy("to").agg(F.min("id").alias("component_id"))
    nodes = lookup(nodes, least_id, ["to"]).select("key0", "key1", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = lookup(keyed.select("id", "key0", "key1"), nodes, ["key0", "key1"])
    component = F.when(F.col("n_links") > 0, F.col("component_id")).otherwise(F.col("id"))
    return out.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def _links(part: DataFrame, n: int, size: int, least: float, tile: int) -> DataFrame:
    """``node``, ``links`` and ``to`` of the linked vectors among those of one length, a row for each group of tiles."""
    unit = Normalizer(inputCol="given", outputCol="unit").transform(part.select(array_to_vector(F.col("vector").cast("array<double>")).alias("given")))
    rotation = PCA(k=size, inputCol="unit", outputCol="turned").fit(unit).pc.toArray() if n > 1 else np.eye(size)
    depth = max(0, ceil(log2(min(n / tile, MOST_TILES)))) if n > tile else 0
    share = min(1.0, SAMPLE * 2**depth / n)
    drawn = part.where(F.pmod(F.xxhash64("key0"), F.lit(1_000_000)) < int(share * 1_000_000)).select("vector").toArrow() if depth else None
    cuts = splits(matrix(drawn["vector"].combine_chunks()) @ rotation, depth) if depth and drawn.num_rows else []
    reach = sqrt(max(0.0, 2 - 2 * least)) + SLACK
    plain = part.select("node", "copies", "vector")
    kind = plain.schema["vector"].dataType.simpleString()
    placed = plain.mapInArrow(_placed(rotation, cuts, reach), f"node bigint, copies bigint, vector {kind}, home bigint, near array<bigint>")
    meeting = placed.withColumn("other", F.explode("near")).select(
        "node", "copies", "vector", "home", F.least("home", "other").alias("a"), F.greatest("home", "other").alias("b")
    )
    return meeting.groupBy("a", "b").applyInArrow(_compared(rotation, least), "node bigint, links bigint, to bigint")
