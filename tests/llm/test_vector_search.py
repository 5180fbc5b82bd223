"""Vector search against a comparison of every pair."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cambio.llm import vector_search as V
from cambio.session import ship_code

SCHEMA = "vec_id long, vector array<double>, score int, rank string, length double"


def _plain(rows, every, k):
    best = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and abs(x) < float("inf") for x in v):
            best[i] = max(best.get(i, v), v)
    out = []
    for q in best:
        if q % every == 0:
            scores = [(-sum(int(a) * int(b) for a, b in zip(best[q], v)), i) for i, v in best.items() if i != q]
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def _found(spark, rows, every, k=5):
    ship_code(spark)
    df = spark.createDataFrame([(i, v, 1, "x", 1.0) for i, v in rows], SCHEMA)
    return sorted(tuple(r) for r in V.nearest(df, F.col("vec_id") % every == 0, k).collect())


def test_nearest_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(V, "QUERY_BLOCK", 40)
    monkeypatch.setattr(V, "OPENERS", 30)
    rng = random.Random(2)
    rows = []
    for i in range(900):
        long = rng.choice([1, 1, 3, 40])
        rows.append((i, [float(round(rng.gauss(0, long) * 20 / (j + 1))) for j in range(12)]))
    rows += [(900 + i, rows[7][1]) for i in range(30)]  # ties
    rows += [(2000, None), (2001, [1.0, None]), (2002, [float("nan")]), (2003, [float("inf")]), (None, [1.0])]
    rows += [(2004, []), (2010, [0.0] * 12), (2005, [5.0, -3.0]), (7, rows[7][1]), (10, [9.0] * 12)]
    assert _found(spark, rows, 10) == _plain(rows, 10, 5)


def test_products_beyond_double_precision_are_exact(spark):
    rows = [(0, [2.0**31, 3.0]), (1, [2.0**31, 1.0]), (2, [2.0**31, 2.0]), (3, [-(2.0**31), 9.0])]
    assert _found(spark, rows, 3, 2) == _plain(rows, 3, 2)


def test_small_and_empty_tables(spark):
    assert _found(spark, [], 1) == []
    assert _found(spark, [(1, None)], 1) == []
    assert _found(spark, [(50, [1.0, 2.0])], 50) == []
    assert _found(spark, [(1, [1.0, 2.0])], 50) == []
