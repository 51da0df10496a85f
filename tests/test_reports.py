"""Reports without a reference statement: checked against brute force or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata
from collections import defaultdict


from modmetrics import jobs
from modmetrics.config import SAMPLE_RUN_DATE
from modmetrics.functions.text import normalize_body_text


def test_approx_filter_overlap_meets_its_bounds(spark, sf001):
    exact = {(r.filter_a, r.filter_b): r.jaccard for r in jobs.filter_overlap_jaccard(spark, sf001).collect()}
    approx = {(r.filter_a, r.filter_b): r.jaccard_estimate for r in jobs.approx_filter_overlap(spark, sf001).collect()}
    for pair, j in exact.items():
        if j >= 0.6:
            assert pair in approx, pair
    for pair, est in approx.items():
        j = exact.get(pair, 0.0)
        assert j >= 0.4, pair
        assert abs(est - j) <= 0.1, pair


def test_clusters_match_union_find(spark, sf001):
    exact = jobs.filter_overlap_jaccard(spark, sf001).collect()
    got = {r.filter_id: (r.cluster_id, r.cluster_size) for r in jobs.filter_redundancy_clusters(spark, sf001).collect()}
    parent = {f: f for f in got}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in exact:
        if r.jaccard >= 0.8:
            a, b = find(r.filter_a), find(r.filter_b)
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for f in got:
        members[find(f)].append(f)
    for root, fs in members.items():
        for f in fs:
            assert got[f] == (min(fs), len(fs))


def test_greedy_cover_matches_python_greedy(spark, sf0001):
    from modmetrics.plans.scores import ad_flags, filter_hits
    from modmetrics.sources import EventLogs

    logs = EventLogs.at(spark, sf0001)
    dec, ver = logs.read_decisions(spark), logs.read_verdicts(spark)
    hits = filter_hits(ver, [SAMPLE_RUN_DATE]).collect()
    rejected = {(r.ad_id, r.site_code) for r in ad_flags(dec, ver, [SAMPLE_RUN_DATE]).collect() if r.rejected}
    sets = defaultdict(set)
    for h in hits:
        if h.filter_id is not None and h.ad_id is not None and h.site_code is not None and (h.ad_id, h.site_code) in rejected:
            sets[h.filter_id].add((h.ad_id, h.site_code))
    covered, expected = set(), []
    while True:
        best = min(sets, key=lambda f: (-len(sets[f] - covered), f), default=None)
        if best is None or not sets[best] - covered:
            break
        new = sets[best] - covered
        covered |= new
        expected.append((len(expected) + 1, best, len(new), len(covered)))
    got = [tuple(r) for r in jobs.greedy_filter_set_cover(spark, sf0001).orderBy("step").collect()]
    assert got == expected


def test_duplicate_bodies_match_python(spark, sf0001):
    from modmetrics.plans.activity import token_hits
    from modmetrics.sources import EventLogs

    dec = EventLogs.at(spark, sf0001).read_decisions(spark)
    groups = defaultdict(set)
    for r in token_hits(dec, []).collect():
        parts = r.token.split("|") if r.token is not None else []
        if len(parts) >= 3 and parts[0] is not None:
            norm = " ".join(unicodedata.normalize("NFKC", parts[2]).lower().split())
            if norm:
                groups[norm].add(parts[0])
    expected = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {r.normalized_body: list(r.filter_ids) for r in jobs.duplicate_filter_bodies(spark, sf0001).collect()}
    assert got == expected


def test_body_normalisation_ignores_case_space_and_width():
    assert normalize_body_text("  ＣＡＳＨ \t now ") == normalize_body_text("cash now") == "cash now"


def test_approx_latency_ranks_within_one_percent(spark, sf001):
    from modmetrics.plans.facts import hit_facts_for_dates
    from modmetrics.plans.reviews import review_latencies
    from modmetrics.sources import EventLogs

    logs = EventLogs.at(spark, sf001)
    days = [SAMPLE_RUN_DATE - dt.timedelta(days=k) for k in range(7)]
    lat = review_latencies(hit_facts_for_dates(logs.read_decisions(spark), logs.read_dequeued(spark), days),
                           ["year", "month", "day"]).collect()
    values = defaultdict(list)
    for r in lat:
        values[(r.site_code, r.year, r.month, r.day)].append(r.minutes)
    got = jobs.approx_review_latency_quantiles(spark, sf001).collect()
    assert len(got) == len(values)
    for r in got:
        vs = sorted(values[(r.site_code, r.year, r.month, r.day)])
        n = len(vs)
        assert r.reviews == n
        tol = max(1, math.ceil(0.01 * n))
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_reject_model_beats_chance_on_held_out_day(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from modmetrics.plans.facts import hit_facts
    from modmetrics.plans.model import review_events
    from modmetrics.sources import EventLogs

    scored = jobs.moderator_reject_model(spark, sf001)
    logs = EventLogs.at(spark, sf001)
    labels = review_events(hit_facts(logs.read_decisions(spark), logs.read_dequeued(spark), SAMPLE_RUN_DATE))
    joined = scored.join(labels, ["ad_id", "site_code", "moderator_decision_timestamp"])
    assert joined.count() == scored.count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_reject", labelCol="label").evaluate(joined)
    assert auc >= 0.6
