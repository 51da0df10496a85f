from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from modmetrics.llm.mixture import mix_sources, mixed_documents


def targets(sizes, weights, limit=3):
    """Share the words by weight; hand on what is above a source's limit until none is."""
    full, left = {}, sum(sizes.values())
    while True:
        rest = {s: w for s, w in weights.items() if s not in full}
        share = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        over = [s for s in rest if share[s] > limit * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = limit * sizes[s]
            left -= full[s]


def test_sources_meet_their_targets(documents):
    rows = mix_sources(documents).collect()
    source = {r["doc_id"]: r["source"] for r in documents.collect()}
    sizes, taken, largest, target = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for r in rows:
        s = source[r["doc_id"]]
        sizes[s] += r["size"]
        taken[s] += r["taken"]
        largest[s] = max(largest[s], r["size"])
        target[s] = r["target"]
        assert r["taken"] == r["repeats"] * r["size"] <= 3 * r["size"]
    want = targets(sizes, {s: i % 3 + 1 for i, s in enumerate(sorted(sizes))})
    for s in sizes:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - target[s]) <= largest[s]
    assert abs(sum(taken.values()) - sum(sizes.values())) <= max(largest.values())
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(documents.repartition(5)).collect()))


def test_given_weights_and_odd_rows(spark, odd_documents):
    weights = spark.createDataFrame([("s1", 1.0), (None, 1.0)], "source string, weight double")
    rows = mix_sources(odd_documents, weights).collect()
    assert len(rows) == odd_documents.count()
    assert all(r["taken"] == 0 for r in rows if r["doc_id"] in (3, 4, 5, 7))
    assert mix_sources(odd_documents.where("false")).count() == 0
    assert mix_sources(odd_documents).count() == odd_documents.count()
    assert mixed_documents(odd_documents).columns == odd_documents.columns


def test_rows_without_an_id_are_served_like_the_others(spark):
    rows = [(None if i % 2 else i, f"text {i} " + "word " * (i % 5), f"s{i % 3}") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = [r["doc_id"] for r in mixed_documents(docs).collect()]
    assert 40 < taken.count(None) < 80 and abs(len(taken) - 120) < 10
    known = docs.where("doc_id is not null")
    want = {r["doc_id"]: r["repeats"] for r in mix_sources(known).collect() if r["repeats"]}
    assert Counter(r["doc_id"] for r in mixed_documents(known).collect()) == want
