"""Reports on promoting filters and on their versions, and the named tables, against plain loops."""

from __future__ import annotations

import math
from itertools import combinations

import pytest
from comparison import rows_of_spark

from modmetrics import jobs
from modmetrics.plans import promotion, refresh
from modmetrics.sources import EventLogs

RANGE = {"start": "2024-03-29", "end": "2024-03-31"}


@pytest.fixture(scope="module")
def reviewed(spark, sf001):
    """Reviews of three days with their sets of filters, and the facts they come from."""
    days = [f"2024-03-{d}" for d in (29, 30, 31)]
    facts = jobs._facts(spark, sf001, days).cache()
    sets = {}
    for r in facts.where("moderator_decision != 'autoreject' and filter_id is not null").collect():
        sets.setdefault((r.ad_id, r.site_code, r.moderator_decision_timestamp, r.moderator_decision), set()).add(r.filter_id)
    yield facts, sets
    facts.unpersist()


def test_promotion_plan(reviewed):
    facts, sets = reviewed
    want = {}
    for site in {key[1] for key in sets}:
        own = [(key[3] == "reject", filters) for key, filters in sets.items() if key[1] == site]
        names = {f for _, filters in own for f in filters}
        count = {f: (sum(f in s for _, s in own), sum(r for r, s in own if f in s)) for f in names}
        left, saved, wrong = own, 0, 0
        for position, f in enumerate(sorted(names, key=lambda f: (-(count[f][1] + 1) / (count[f][0] + 2), -count[f][0], f)), 1):
            now = [r for r, s in left if f in s]
            left = [(r, s) for r, s in left if f not in s]
            saved, wrong = saved + len(now), wrong + now.count(False)
            want[site, f] = (position, *count[f], len(now), saved, wrong, pytest.approx(wrong / saved))
        assert saved == len(own)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in promotion.auto_reject_promotion_plan(facts).collect()} == want


def test_combinations(reviewed):
    facts, sets = reviewed
    groups = {}
    for (ad, site, _, decision), filters in sets.items():
        for n in (1, 2, 3):
            for of in combinations(sorted(filters), n):
                groups.setdefault(of, []).append(((ad, site), decision == "reject"))
    share = {of: sum(r for _, r in rows) / len(rows) for of, rows in groups.items()}
    want = {}
    for of, rows in groups.items():
        best, ads = max(share[f,] for f in of), len({ad for ad, _ in rows})
        if len(of) > 1 and ads >= 2 and share[of] > best:
            want[(*of, None)[:3]] = (ads, len(rows), sum(r for _, r in rows), pytest.approx(share[of]), pytest.approx(best))
    got = promotion.filter_combination_precision(facts, least_ads=2).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and want


def test_version_impact(spark):
    seen = [("f", "1", "2024-03-01"), ("f", "2", "2024-03-02"), ("f", "3", "2024-03-05"), ("g", "1", "2024-03-01"), ("f", "0", None)]
    catalog = spark.createDataFrame(seen, "filter_id string, filter_version string, first_seen_utc string")
    catalog = catalog.withColumn("first_seen_utc", catalog.first_seen_utc.cast("timestamp_ntz"))
    facts = spark.createDataFrame(
        [("f", "1", "reject")] + [("f", "1", "accept")] * 3 + [("f", "2", "reject")] * 3 + [("f", "2", "edit"), ("f", "2", "autoreject")],
        "filter_id string, filter_version string, moderator_decision string",
    )
    got = {r.filter_version: tuple(r)[2:] for r in promotion.filter_version_impact(catalog, facts).collect()}
    assert got == {"2": ("1", 4, 3, 4, 1, 0.5, pytest.approx(0.5 / math.sqrt(0.25 * 0.5))), "3": ("2", 0, 0, 4, 3, None, None)}


def test_named_tables(spark, sf0001):
    wh, logs = jobs._new_database(spark), EventLogs.at(spark, sf0001)
    for day in ("2024-03-28", "2024-03-29", "2024-03-30", "2024-03-31"):
        refresh.daily_refresh(wh, logs, day)
    inventory = rows_of_spark(refresh.named_partition_inventory(wh))
    days = {name: sorted(r[3] for r in inventory if r[0] == name) for name in refresh.TABLES}
    assert days == {name: ["28", "29", "30", "31"] for name in refresh.TABLES[:3]} | {"fp_samples": ["29", "30", "31"]}
    assert all(r[4] > 0 for r in inventory)
    refresh.daily_refresh(wh, logs, "2024-03-31")
    assert rows_of_spark(refresh.named_partition_inventory(wh)) == inventory

    dashboard = refresh.filter_dashboard(wh, "2024-03-31").collect()
    facts = spark.table(f"{wh.database}.hit_facts").where("day = '31' and ad_id is not null and moderator_decision is not null")
    assert sum(r.accepted + r.edited + r.rejected + r.autorejected for r in dashboard) == facts.count()
    assert len({tuple(r)[:5] for r in dashboard}) == len(dashboard)
    scores = spark.table(f"{wh.database}.redundancy_score").where("day = '31'")
    assert sum(r.precision_pct is not None for r in dashboard) == scores.count()


def test_both_logs_report_the_same(spark, odd):
    import json

    def rows(name):
        return spark.read.parquet(f"{odd}/{name}.parquet").collect()

    def tokens(text):
        try:
            found = json.loads(text or "[]")
        except ValueError:
            return []
        return found if isinstance(found, list) and all(isinstance(t, str) for t in found) else []

    def hits(log):
        return {("filter_hit", r.site_code, r.year, r.month, r.day, r.ad_id, t) for r in log if r.source == "ad-filters" for t in tokens(r.matches)}

    def rejected(log):
        return {("rejected_ad", r.site_code, r.year, r.month, r.day, r.ad_id and str(r.ad_id), "") for r in log if r.decision == "reject"}

    decisions = rows("decisions")
    fact_side = hits(decisions) | rejected(rows("dequeued"))
    score_side = hits(rows("verdicts")) | rejected([r for r in decisions if r.category == "default"])
    want = {}
    for item in fact_side | score_side:
        if item[1] is not None and item[5] is not None:
            counts = want.setdefault(item[:5], [0, 0, 0])
            counts[0 if item in fact_side & score_side else 1 if item in fact_side else 2] += 1
    assert {tuple(r)[:5]: list(r)[5:8] for r in jobs.input_log_agreement(spark, odd).collect()} == want
