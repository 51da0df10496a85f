"""Reports on what filters bring about, against plain loops over small logs."""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import functions as F

from modmetrics import jobs
from modmetrics.plans import facts, reviews
from modmetrics.plans.overlap import approx_filter_overlap, filter_overlap_jaccard


def versions(matches):
    try:
        tokens = json.loads(matches or "[]")
    except ValueError:
        return set()
    fields = [t.split("|") for t in tokens or []]
    return {(f[0], f[1] if len(f) > 1 else None) for f in fields}


def test_reversals_of_auto_rejects(spark, sf0001):
    decisions = spark.read.parquet(f"{sf0001}/decisions.parquet")
    dequeued = spark.read.parquet(f"{sf0001}/dequeued.parquet")
    by_ad = defaultdict(list)
    for r in dequeued.where("decision in ('accept', 'edit', 'reject')").collect():
        by_ad[str(r["ad_id"]), r["site_code"]].append((r["received_ts"], r["decision"]))
    expected = defaultdict(lambda: [0, 0, 0])
    triggers = facts.triggers_of(decisions, strict=False).where("filter_decision = 'reject'")
    columns = ["ad_id", "site_code", "trigger_utc", "matches"]
    for ad, site, at, matches in triggers.dropna(subset=columns[:3]).select(*columns).distinct().collect():
        later = sorted(x for x in by_ad[ad, site] if x[0] > at)
        for version in versions(matches):
            n = expected[(site, *version)]
            n[0] += 1
            n[1] += bool(later)
            n[2] += bool(later) and later[0][1] == "accept"
    got = reviews.auto_reject_reversals(decisions, dequeued).collect()
    assert {tuple(r)[:3]: list(r)[3:6] for r in got} == dict(expected)
    assert all(r["reversed_share"] == (r["reversed"] / r["reviewed"] if r["reviewed"] else None) for r in got)


def test_impact_of_switching_a_filter_off(spark, sf0001):
    decisions = spark.read.parquet(f"{sf0001}/decisions.parquet")
    dequeued = spark.read.parquet(f"{sf0001}/dequeued.parquet")
    rows = facts.hit_facts_for_dates(decisions, dequeued, ["2024-03-29", "2024-03-30", "2024-03-31"])
    events, ads = defaultdict(set), defaultdict(set)
    for r in rows.where("ad_id is not null and filter_id is not null").collect():
        if r["moderator_decision"] in ("accept", "edit", "reject"):
            key = ("ad_id", "moderator_decision", "trigger_timestamp", "moderator_decision_timestamp")
            events[r["site_code"], *(r[k] for k in key), tuple(r["filter_legacy"])].add(r["filter_id"])
        if r["moderator_decision"] in ("reject", "autoreject"):
            ads[r["site_code"], r["ad_id"]].add(r["filter_id"])
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for at, groups in ((0, events), (2, ads)):
        for (site, *_), filters in groups.items():
            for f in filters:
                expected[site, f][at] += 1
                expected[site, f][at + 1] += len(filters) == 1
    got = reviews.filter_switch_off_impact(rows).collect()
    assert {(r["site_code"], r["filter_id"]): list(r)[2:] for r in got} == dict(expected)


def test_sessions_join_over_hours_and_split_at_gaps(spark):
    # Made-up events of one ad: minutes after midnight.
    minutes = [5, 34, 64, 94, 125, 125, 600]
    events = spark.createDataFrame([(i, m) for i, m in enumerate(minutes)], "n int, m int")
    at = F.expr("timestamp_ntz'2024-03-30 00:00:00' + make_dt_interval(0, 0, m)")
    day = [F.lit(v).alias(n) for n, v in (("year", "2024"), ("month", "03"), ("day", "30"))]
    decisions = events.where("n % 2 = 0").select(
        F.lit("7").alias("ad_id"), F.lit("pl").alias("site_code"), F.lit("ad-filters").alias("source"),
        F.lit("reject").alias("decision"), F.lit("default").alias("category"),
        F.date_format(at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("received"), F.lit("[]").alias("matches"), *day,
    )
    dequeued = events.where("n % 2 = 1").select(
        F.lit(7).cast("long").alias("ad_id"), F.lit("pl").alias("site_code"),
        F.when(F.col("n") == 5, "accept").otherwise("edit").alias("decision"), at.alias("received_ts"), *day,
    )
    both = [df.unionByName(df) for df in (decisions, dequeued)]  # repeats count once
    got = reviews.ad_moderation_sessions(*both).orderBy("session_start").collect()
    shape = [(r["session_start"].hour * 60 + r["session_start"].minute, r["session_end"].hour * 60 + r["session_end"].minute, *r[4:]) for r in got]
    assert shape == [(5, 94, 2, 2, "edit"), (125, 125, 1, 1, "accept"), (600, 600, 1, 0, None)]


def test_hourly_auto_rejects_are_those_of_the_facts(spark, sf0001):
    decisions = spark.read.parquet(f"{sf0001}/decisions.parquet")
    rows = jobs.hit_facts(spark, sf0001).where("moderator_decision = 'autoreject'")
    keys = ["site_code", "filter_id", "filter_version", "hours"]
    expected = rows.groupBy(*keys).agg(F.countDistinct("ad_id"), F.count("*")).collect()
    assert set(reviews.auto_reject_counts_by_hour(decisions, "2024-03-31").collect()) == set(expected)


def test_estimated_overlap_is_close(spark, sf001):
    decisions = spark.read.parquet(f"{sf001}/decisions.parquet")
    exact = {(r["filter_a"], r["filter_b"]): r["jaccard"] for r in filter_overlap_jaccard(decisions, "2024-03-31").collect()}
    got = {(r["filter_a"], r["filter_b"]): r["jaccard_estimate"] for r in approx_filter_overlap(decisions, "2024-03-31").collect()}
    assert {pair for pair, j in exact.items() if j >= 0.6} <= set(got)
    assert all(abs(exact[pair] - j) <= 0.06 for pair, j in got.items())
