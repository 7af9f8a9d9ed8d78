"""Nearest neighbours against all distances, computed one by one."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from hourly_archive.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, length string"


def test_nearest(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TILE_ROWS", 50)
    vectors = np.random.default_rng(1).normal(size=(300, 8)).astype(np.float32)
    vectors[100:140] = vectors[0]  # ties
    odd = [(1000, None, ""), (1001, [0.0] * 8, ""), (1002, [float("nan")] * 8, ""), (1003, [None] * 8, ""), (1004, [], ""), (None, [1.0] * 8, ""), (1010, [1.0, 2.0], "")]
    rows = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + odd, SCHEMA)
    expected, exact = set(), vectors.astype(float)
    for q in range(0, 300, 10):
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(300), distance)) if i != q][:10]
        expected |= {(q, rank, int(i), float(distance[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in vector_search.nearest(rows, F.col("vec_id") % 10 == 0).collect()} == expected
    assert vector_search.nearest(rows.limit(0), F.lit(True)).count() == 0
