"""Audits of the review pairing, against plain loops over small logs made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from comparison import rows_of_spark
from made_up_logs import load, logs, review, trigger

from modmetrics import jobs
from modmetrics.plans import facts, reliability

DAY = dt.date(2024, 3, 20)


def test_the_nearest_candidate_is_the_paired_trigger(spark, sf001):
    candidates = jobs.review_trigger_candidates_bounded(spark, sf001, start="2024-03-31", end="2024-03-31").where("nearness = 1")
    columns = ["ad_id", "site_code", "review_utc", "moderator_decision", "trigger_utc", "filter_decision", "filters"]
    paired = jobs.asof_join_backward(spark, sf001, run_date="2024-03-31")
    assert rows_of_spark(candidates.select(*columns)) == rows_of_spark(paired.select(*columns))


def test_repeat_reviews(spark, sf001):
    decisions = spark.read.parquet(f"{sf001}/decisions.parquet").where("source = 'ad-filters'").select("ad_id", "site_code", "received").collect()
    fired, reviewed = {}, {}
    for ad, site, received in decisions:
        if ad and site and received:
            fired.setdefault((ad, site), []).append(dt.datetime.fromisoformat(received[:19]))
    for r in spark.read.parquet(f"{sf001}/dequeued.parquet").where("decision in ('accept', 'edit', 'reject')").collect():
        if r.ad_id is not None and r.site_code is not None:
            of_ad = reviewed.setdefault((str(r.ad_id), r.site_code), {})
            of_ad[r.received_ts] = min(r.decision, of_ad.get(r.received_ts, "z"))
    pairs = {}
    for (ad, site), of_ad in reviewed.items():
        times = sorted(of_ad)
        for a, b in zip(times, times[1:]):
            if of_ad[a] != "edit" and not any(a < t <= b for t in fired.get((ad, site), ())):
                pairs.setdefault(site, []).append((of_ad[a], of_ad[b]))
    got = {r.site_code: r for r in jobs.repeat_review_agreement(spark, sf001).collect()}
    assert got.keys() == pairs.keys()
    for site, of_site in pairs.items():
        n, agreed = len(of_site), sum(a == b for a, b in of_site)
        chance = sum(np.mean([a == d for a, _ in of_site]) * np.mean([b == d for _, b in of_site]) for d in ("accept", "reject"))
        assert tuple(got[site])[1:] == (n, agreed, pytest.approx(agreed / n), pytest.approx(chance))


def test_reliability_recovers_known_rates():
    """Made-up judgements: filters of known precision, a moderator and a scorer of known errors."""
    chance = np.random.default_rng(4)
    precision, hits, alarms = np.linspace(0.05, 0.95, 40), (0.9, 0.7), (0.08, 0.2)
    counts = np.zeros((40, 2, 3))
    for i, p in enumerate(precision):
        bad = chance.random(4000) < p
        rejected, scored = (np.where(bad, chance.random(4000) < h, chance.random(4000) < a).astype(int) for h, a in zip(hits, alarms))
        scored[chance.random(4000) < 0.3] = 2  # no verdict
        np.add.at(counts[i], (rejected, scored), 1)
    found, rates = reliability.estimate(counts)
    assert np.abs(found - precision).max() < 0.05
    assert np.abs(rates - np.array(list(zip(alarms, hits)))).max() < 0.03


def test_reliability_counts_each_review_once_for_a_filter(spark):
    at = dt.datetime(2024, 3, 20, 12)
    decisions, dequeued = logs(spark, [trigger(at, matches='["f|1", "f|2", "g|1"]')], [review(at + dt.timedelta(minutes=1), decision="reject")])
    verdicts = spark.createDataFrame([("1", "pl", "ad-scorer", "ad.verdict.reject", *load(DAY))], "ad_id string, site_code string, source string, verdict_type string, year string, month string, day string")
    of = reliability.outcome_patterns(facts.hit_facts(decisions, dequeued, DAY), verdicts, [DAY])
    assert rows_of_spark(of.select("filter_id", "rejected", "scored", "n")) == {("f", True, True, 1): 1, ("g", True, True, 1): 1}
