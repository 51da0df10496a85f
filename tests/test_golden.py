"""The four daily tables on a hand-built day with a clock change.

Expected rows were worked out by hand from the rules each job states.
"""

from __future__ import annotations

import datetime as dt

import fixtures as fx
import pytest

from modmetrics.plans import dashboard, facts, scores
from modmetrics.schemas import DECISIONS, VERDICTS


def ts(s: str | None) -> dt.datetime | None:
    return None if s is None else dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def logs(spark):
    return fx.decisions(spark), fx.dequeued(spark), fx.verdicts(spark)


@pytest.fixture(scope="module")
def hit_rows(logs):
    dec, deq, _ = logs
    return facts.hit_facts(dec, deq, fx.RUN_DATE)


def test_hit_facts(hit_rows):
    got = sorted(
        (
            r.ad_id, r.site_code, r.filter_id, r.filter_version, r.filter_body, r.filter_default_decision,
            r.moderator_decision, r.filter_decision, r.date_diff_min, r.trigger_timestamp,
            r.moderator_decision_timestamp, r.hours, r.year, r.month, r.day,
        )
        for r in hit_rows.collect()
    )
    d = "2022-03-27"
    expected = sorted(
        [
            ("1", "pl", "f1", "1", "cash", "premoderate", "accept", "premoderate", "20",
             ts(f"{d} 01:50:00"), ts(f"{d} 03:10:00"), "3", "2022", "03", "27"),
            ("1", "pl", "f4", "2", None, None, "accept", "premoderate", "20",
             ts(f"{d} 01:50:00"), ts(f"{d} 03:10:00"), "3", "2022", "03", "27"),
            ("1", "pl", "f1", "1", "cash", "premoderate", "edit", "premoderate", "250",
             ts(f"{d} 01:50:00"), ts(f"{d} 07:00:30"), "7", "2022", "03", "27"),
            ("1", "pl", "f4", "2", None, None, "edit", "premoderate", "250",
             ts(f"{d} 01:50:00"), ts(f"{d} 07:00:30"), "7", "2022", "03", "27"),
            ("2", "kz", "f2", "3", "gun", "reject", "autoreject", "reject", None,
             ts(f"{d} 01:30:00"), None, "1", "2022", "03", "27"),
            ("10", "kz", "f2", "3", "gun", "reject", "autoreject", "reject", None,
             ts(f"{d} 01:30:00"), None, "1", "2022", "03", "27"),
            ("4", "pt", "f3", "1", "a", "b", "reject", "postmoderate", "600",
             ts("2022-03-26 23:00:00"), ts(f"{d} 10:00:00"), "10", "2022", "03", "27"),
            ("9", "uz", "f2", "3", "gun", "reject", "accept", "postmoderate", "5",
             ts(f"{d} 11:00:40"), ts(f"{d} 11:05:50"), "11", "2022", "03", "27"),
        ],
        key=lambda t: tuple("" if v is None else str(v) for v in t),
    )
    assert sorted(got, key=lambda t: tuple("" if v is None else str(v) for v in t)) == expected
    legacy = {tuple(r.filter_legacy) for r in hit_rows.where("ad_id = '1'").collect()}
    assert legacy == {(fx.A, fx.S)}


def test_hit_facts_do_not_depend_on_session_zone(spark, logs):
    dec, deq, _ = logs
    base = sorted(map(tuple, facts.hit_facts(dec, deq, fx.RUN_DATE).drop("filter_legacy").collect()), key=str)
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        other = sorted(map(tuple, facts.hit_facts(dec, deq, fx.RUN_DATE).drop("filter_legacy").collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other


def test_decision_counts(hit_rows):
    counts = dashboard.decision_counts(hit_rows).collect()
    assert len(counts) == 7
    kz = [r for r in counts if r.site_code == "kz"]
    assert [r.total_decisions for r in kz] == [2]
    assert sum(r.total_decisions for r in counts) == 8


def test_fp_samples(hit_rows):
    rows = dashboard.fp_samples(hit_rows).collect()
    assert sorted((r.ad_id, r.filter_id) for r in rows) == [("1", "f1"), ("1", "f4"), ("9", "f2")]


def _score(df):
    return {
        (r.site_code, r.filter_id): (
            r.filter_detection, r.filter_detection_only, round(r.avg_filter_false_positive, 6),
            r.filter_false_positive_only,
        )
        for r in df.collect()
    }


def test_redundancy_score_default(logs):
    dec, _, ver = logs
    got = _score(scores.redundancy_score(dec, ver, fx.RUN_DATE))
    assert got == {("kz", "f1"): (1, 0, 0.0, 0), ("kz", "f2"): (2, 0, 0.0, 0), ("pt", "f1"): (1, 1, 0.333333, 1)}


def test_redundancy_score_scorer_on_hit(logs):
    dec, _, ver = logs
    got = _score(scores.redundancy_score(dec, ver, fx.RUN_DATE, scorer_on_hit=True))
    assert got[("pt", "f1")] == (1, 1, 0.333333, 0)
    assert got[("kz", "f2")] == (2, 0, 0.0, 0)


def test_redundancy_score_all_paths(logs):
    dec, _, ver = logs
    got = _score(scores.redundancy_score(dec, ver, fx.RUN_DATE, all_paths=True))
    assert got[("pt", "f1")] == (1, 1, 0.5, 2)


def test_coverage_and_precision(logs):
    dec, _, ver = logs
    score = scores.redundancy_score(dec, ver, fx.RUN_DATE)
    cov = {(r.site_code, r.filter_id): r.coverage_pct for r in scores.coverage_pct(score).collect()}
    prec = {(r.site_code, r.filter_id): round(r.precision_pct, 6) for r in scores.precision_pct(score).collect()}
    assert cov == {("kz", "f1"): 100.0, ("kz", "f2"): 100.0, ("pt", "f1"): 0.0}
    assert prec == {("kz", "f1"): 100.0, ("kz", "f2"): 100.0, ("pt", "f1"): 66.666667}


def test_malformed_matches_fail_strict_and_vanish_lenient(spark):
    # Corrupted token text, made up for the test.
    bad = spark.createDataFrame(
        [("1", "pl", "ad-filters", "reject", "auto", "2022-03-27T00:40:00Z", "[oops", "2022", "03", "27")],
        DECISIONS,
    )
    empty = fx.dequeued(spark).limit(0)
    with pytest.raises(Exception):
        facts.hit_facts(bad, empty, fx.RUN_DATE).collect()
    assert facts.hit_facts(bad, empty, fx.RUN_DATE, strict=False).count() == 0


def test_json_null_path_wins_and_gives_no_hits(spark):
    # A JSON null at index 1 hides the tokens at index 2 (made-up verdict).
    ov = '[{},{"extra":{"matchesCompressed":null}},{"extra":{"matchesCompressed":["f1|1|x|reject"]}}]'
    v = spark.createDataFrame(
        [("1", "pl", "ad-scorer", "ad.verdict.reject", None, None, ov, "2022", "03", "27")], VERDICTS
    )
    assert scores.nested_hits(v, fx.RUN_DATE).count() == 0
    all_paths = scores.nested_hits(v, fx.RUN_DATE, scores.nested_matches_any_index())
    assert [r.filter_id for r in all_paths.collect()] == ["f1"]


def test_lenient_facts_let_a_malformed_trigger_hide_older_ones(spark):
    # Corrupted token text on the latest trigger, made up for the test.
    rows = [
        ("1", "pl", "ad-filters", "premoderate", "auto", "2022-03-27T00:20:00Z", '["f1|1|x|premoderate"]'),
        ("1", "pl", "ad-filters", "premoderate", "auto", "2022-03-27T00:40:00Z", "[oops"),
    ]
    dec = spark.createDataFrame([(*r, "2022", "03", "27") for r in rows], DECISIONS)
    deq = fx.dequeued(spark).where("ad_id = 1")
    assert facts.hit_facts(dec, deq, fx.RUN_DATE, strict=False).count() == 0
    assert facts.malformed_triggers(dec, [fx.RUN_DATE]).count() == 1
    good = dec.where("matches <> '[oops'")
    assert facts.hit_facts(good, deq, fx.RUN_DATE).count() == 2
