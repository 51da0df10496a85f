"""Operators against brute-force versions on small generated inputs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from modmetrics.operators import asof, asof_join, explode_tokens, top_n_per_group
from pyspark.sql import functions as F

BASE = dt.datetime(2024, 3, 31, 0, 0, 0)


def _rows(seed: int, n_left: int, n_right: int):
    rnd = random.Random(seed)
    keys = ["a", "b", "hot", None]
    # Coarse seconds so equal instants (ties) are common.
    def t():
        return None if rnd.random() < 0.05 else BASE + dt.timedelta(seconds=rnd.randrange(0, 4000, 7))

    left = [(rnd.choice(keys), t(), i) for i in range(n_left)]
    right = [(rnd.choice(keys), t(), rnd.choice(["x", "y", None]), j) for j in range(n_right)]
    return left, right


def _brute(left, right, direction, strict):
    out = []
    for k, lt, li in left:
        if k is None or lt is None:
            continue
        cands = [
            r for r in right
            if r[0] == k and r[1] is not None
            and ((r[1] < lt if strict else r[1] <= lt) if direction == "backward" else (r[1] > lt if strict else r[1] >= lt))
        ]
        if not cands:
            continue
        best_t = max(c[1] for c in cands) if direction == "backward" else min(c[1] for c in cands)
        tied = [c for c in cands if c[1] == best_t]
        # Greatest tie-break (NULL lowest), then greatest payload id.
        best = max(tied, key=lambda c: ((c[2] is not None, c[2] or ""), c[3]))
        out.append((k, lt, li, best[1], best[2], best[3]))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("direction", ["backward", "forward"])
@pytest.mark.parametrize("strict", [True, False])
@pytest.mark.parametrize("bucket", [1, 60, 100_000])
def test_asof_join_matches_brute_force(spark, seed, direction, strict, bucket):
    left, right = _rows(seed, 60, 80)
    ldf = spark.createDataFrame(left, "k string, lt timestamp_ntz, li int")
    rdf = spark.createDataFrame(right, "k string, rt timestamp_ntz, tag string, rj int")
    got = asof_join(ldf, rdf, ["k"], "lt", "rt", right_order=["tag", "rj"], strict=strict,
                    direction=direction, bucket_seconds=bucket)
    rows = sorted((r.k, r.lt, r.li, r.rt, r.tag, r.rj) for r in got.collect())
    assert sorted(rows, key=str) == _brute(left, right, direction, strict)


@pytest.mark.parametrize("direction", ["backward", "forward"])
@pytest.mark.parametrize("strict", [True, False])
@pytest.mark.parametrize("crowded", [0, 60])
def test_asof_join_of_crowded_keys(spark, monkeypatch, direction, strict, crowded):
    """All keys, or only the fullest ones, are sorted in time buckets; two kinds of right rows are found in one pass."""
    monkeypatch.setattr(asof, "CROWDED_ROWS", crowded)
    left, right = _rows(4, 60, 80)
    left, right = left + [("hot", t, 100 + i) for _, t, i in left], right + [("hot", t, tag, 100 + j) for _, t, tag, j in right]
    ldf = spark.createDataFrame(left, "k string, lt timestamp_ntz, li int")
    rdf = spark.createDataFrame(right, "k string, rt timestamp_ntz, tag string, rj int")
    options = {"right_order": ["tag", "rj"], "strict": strict, "direction": direction, "bucket_seconds": 60}
    got = asof_join(ldf, rdf, ["k"], "lt", "rt", **options)
    assert sorted(map(tuple, got.select("k", "lt", "li", "rt", "tag", "rj").collect()), key=str) == _brute(left, right, direction, strict)
    kinds = rdf.withColumns({"even": F.col("rj") % 2 == 0, "third": F.col("rj") % 3 == 0})
    both = asof_join(ldf, kinds, ["k"], "lt", "rt", **options, among={"of_even": "even", "of_third": "third"}).collect()
    for name, n in (("of_even", 2), ("of_third", 3)):
        rows = [(r.k, r.lt, r.li, r[name].rt, r[name].tag, r[name].rj) for r in both if r[name]]
        assert sorted(rows, key=str) == _brute(left, [r for r in right if r[3] % n == 0], direction, strict)


def test_asof_join_deals_rows_out_once(spark):
    left, right = _rows(5, 60, 80)
    ldf = spark.createDataFrame(left, "k string, lt timestamp_ntz, li int")
    got = asof_join(ldf, spark.createDataFrame(right, "k string, rt timestamp_ntz, tag string, rj int"), ["k"], "lt", "rt")
    got.collect()
    plan = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Window [") == 1 and "SortAggregate" not in plan and "SortMergeJoin" not in plan


def test_explode_tokens_keeps_null_elements_only(spark):
    rows = [(1, None), (2, []), (3, [None]), (4, ["a|1", None])]
    got = explode_tokens(spark.createDataFrame(rows, "i int, tokens array<string>"), "tokens", ["i"])
    assert sorted(((r.i, r.filter_id, r.filter_version) for r in got.collect()), key=str) == [(3, None, None), (4, "a", "1"), (4, None, None)]


def test_top_n_per_group_keeps_repeats_and_plans_a_group_limit(spark):
    rows = [("g", 5)] * 3 + [("g", 4), ("g", 3), ("g", 2), ("h", 1)]
    df = spark.createDataFrame(rows, "g string, v int")
    top = top_n_per_group(df, ["g"], [F.col("v").desc()], 5)
    assert sorted(tuple(r) for r in top.collect()) == sorted([("g", 5)] * 3 + [("g", 4), ("g", 3), ("h", 1)])
    assert "WindowGroupLimit" in top._jdf.queryExecution().executedPlan().toString()
