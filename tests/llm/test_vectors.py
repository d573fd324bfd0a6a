"""Similar vectors against a comparison of all pairs."""

import math
from collections import Counter

import numpy as np

from sitegrid.llm import vectors


def expected(rows, least):
    """Links and smallest connected id by comparing every pair."""

    def linked(a, b):
        bad = lambda v: not v or any(x is None or not math.isfinite(x) for x in v) or not any(v)
        if bad(a) or bad(b) or len(a) != len(b):
            return False
        return np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)) >= least

    links = [[j for j in range(len(rows)) if j != i and linked(rows[i][1], rows[j][1])] for i in range(len(rows))]
    out = []
    for i, (name, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        first = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        out.append((name, len(links[i]), first, first == name))
    return Counter(out)


def check(spark, rows, **options):
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id bigint, embedding array<double>, label int, node int").repartition(3)
    assert Counter(map(tuple, vectors.near_vectors(table, **options).collect())) == expected(rows, options.get("least", 0.95))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 0.0]), (2, [0.95, math.sqrt(1 - 0.95**2)]), (3, [2.0, 0.0]), (3, [2.0, 0.0]), (4, None), (5, []), (6, [0.0, 0.0]),
        (7, [nan, 1.0]), (8, [inf, 1.0]), (9, [None, 1.0]), (10, [1.0, 0.0, 0.0]), (11, [1e-100, 0.0]), (None, [-1.0, 0.0]), (12, [-1.0, 0.01]), (12, [0.0, 1.0]),
    ]
    check(spark, rows)


def test_no_vectors(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_many_tiles(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(40, 6)) * [4, 2, 1, 1, 1, 1]
    near = centres[draw.integers(0, 40, 500)] + draw.normal(size=(500, 6)) * 0.15
    same = np.repeat(near[:1], 200, axis=0)  # one vector that a fourth of the rows hold
    rows = [(int(i), v.tolist()) for i, v in enumerate(np.concatenate([near, same]))]
    check(spark, rows, tile=20, least=0.98)


def test_tiles_miss_no_neighbour():
    draw = np.random.default_rng(2)
    points = draw.normal(size=(600, 3))
    cuts = vectors.splits(points[::2], 5)  # more levels than dimensions
    row, tile = vectors.tiles_near(points, cuts, 0.5)
    met, home = set(zip(row.tolist(), tile.tolist(), strict=True)), tile[:600]
    near = np.linalg.norm(points[:, None] - points, axis=2) <= 0.5
    assert all((i, home[j]) in met for i, j in np.argwhere(near).tolist())
    assert len(met) == len(row) < 600 * 32
