from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from modmetrics.llm.neighbors import top_k_neighbors


def brute_force(rows, k):
    usable = [(r[0], [math.floor(64 * x) for x in r[1]]) for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    out = []
    for q, v in usable:
        if q % 20 == 0:
            hits = sorted((-int(np.dot(v, w)), i) for i, w in usable if i != q)[:k]
            out += [(q, rank, i, -score) for rank, (score, i) in enumerate(hits, 1)]
    return sorted(out)


def test_equals_brute_force(spark, data_dir):
    vectors = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").select("vec_id", "embedding")
    want = brute_force(vectors.collect(), 20)
    for options in ({}, {"pivots": 7, "block_rows": 13}):
        assert sorted(map(tuple, top_k_neighbors(vectors, F.col("vec_id") % 20 == 0, **options).collect())) == want


def test_clustered_tied_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=4) * 0.1 + 5 * (i % 3)).tolist()) for i in range(200)]
    rows += [(i, [1.0, 1.0, 0.0, 0.0]) for i in range(200, 260)]  # ties
    rows += [(300, None), (320, [1.0, None, 0.0, 0.0]), (340, [math.nan, 0.0, 0.0, 0.0]), (360, [math.inf, 0.0, 0.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    got = top_k_neighbors(df, F.col("vec_id") % 20 == 0, k=5, pivots=6, block_rows=50)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 5)
    assert top_k_neighbors(df.where("false"), F.lit(True)).count() == 0
    assert top_k_neighbors(df.limit(3), F.lit(True)).count() == 6
